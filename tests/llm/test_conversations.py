"""Conversation repairs against trying every repair of short conversations."""

import heapq
import random
import re

from starmart.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(turns):
    """Counts, cost, edits and result of the best repair, by shortest path over whole edit strings."""
    faults, seen = [], set()
    for role, text in turns:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "sound" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    todo = [(0, "", 0, "", ())]
    while todo:
        cost, audit, at, initials, out = heapq.heappop(todo)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if len(initials) < 2 * len(turns) + 2:
            for role in ("user", "assistant"):
                if re.match("s?(ua)*u?$", initials + role[0]):
                    heapq.heappush(todo, (cost + 2, audit + "I", at, initials + role[0], (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, initials, out))
            if faults[at] in ("sound", "truncated"):
                role, text = turns[at]
                more = faults[at] == "truncated"
                for edit, price, new in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")):
                    if new and re.match("s?(ua)*u?$", initials + new[0]):
                        heapq.heappush(todo, (cost + price + more, audit + edit, at + 1, initials + new[0],
                                              (*out, (new, text))))
    pairs = [(a or " ")[:1] + (b or " ")[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), list(out)


def test_repairs_equal_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(cv, "RUN", 5)  # so that longer conversations span several runs
    rng = random.Random(4)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, ""]
    # Texts are made up for the test, among them blank and cut-off ones.
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? \n", "so"]
    rows = {c: [(rng.choice(roles), rng.choice(texts) if rng.random() < .4 else f"Turn {t}.")
                for t in range(rng.choice([1, 2, 3, 4, 6, 8]))] for c in range(150)}
    rows[1000] = [("user", "Hello."), ("assistant", "Hello.")] * 8 + [("user", "Hello.")]
    turns = spark.createDataFrame([(c, t if t else None, r, x) for c, turns in rows.items()
                                   for t, (r, x) in enumerate(turns)], SCHEMA).repartition(5)
    repairs = cv.conversation_repairs(turns)
    expected = {c: plain(turns) for c, turns in rows.items()}
    assert {r.conv_id: tuple(r)[1:] for r in repairs.collect()} == {c: e for c, (e, _) in expected.items()}
    repaired = {c: [] for c in rows}
    for r in cv.repaired_turns(turns, repairs).collect():
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {c: out for c, (_, out) in expected.items()}


def test_odd_tables(spark):
    columns = spark.createDataFrame([(None, 1, "user", "Hi.", 7), (None, 2, "assistant", "Hi.", 8)], SCHEMA + ", cost int")
    assert [tuple(r) for r in cv.conversation_repairs(columns).collect()] == [(None, 0, 0, 0, 0, 0, "KK")]
    assert cv.conversation_repairs(columns.limit(0)).count() == 0


def test_rules_share_their_parts():
    steps = cv.rule_steps(["ei丁", "丁丁七"])
    assert cv.cheapest_repair("七七", steps) == (0, "K" * 8)
    assert cv.cheapest_repair("eieieiei", steps) == cv.cheapest_repair("七七", steps)
