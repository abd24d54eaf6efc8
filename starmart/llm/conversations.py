"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user turn and
an assistant turn. Turns may be blank, repeated, cut off or out of order. Keeping a
turn is free; giving it the role user or assistant, deleting it and inserting an empty
turn have a price, and a truncated turn that stays costs one more. Blank and repeated
turns have to go. Of the cheapest repairs, the one whose letters (Delete, Insert, Keep,
Rerole) come first in ASCII order is taken.

What a repair costs depends only on the roles and faults of the turns. Each
conversation becomes a string of one symbol per turn, and conversations with equal
strings are worked out once. The distinct strings are compressed with a grammar as
Re-Pair does: the commonest pairs of neighbours become symbols of their own, round
after round. Every symbol has one min-plus transfer matrix over what was written last
(nothing, system, user, assistant): the least cost between two such states. That of
a rule is the product of its two parts' matrices, whichever conversation they stand in.
The edits themselves are kept as a rope: an entry remembers only the state between its
two parts, and is spelled out for the entries that a repair passes.

The number of rules is bounded by parameters; what they leave is multiplied symbol by
symbol, so the bounds change no result.

Defined results for odd input: turns stand in the order of their number, those without
one first; turns that share a number by role, then by a digest of the text; a null role
is no role, a null text is blank; turns without conv_id form one conversation; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.numbering import ordered_row_number
from starmart.operators.skew import spread_join
from starmart.storage import materialize

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Rounds of pair replacement, and the pairs replaced in one.
ROUNDS, PAIRS = 10, 256
#: Turns whose symbols are gathered at once.
RUN = 4096

SPACES = " \t\n\x0b\x0c\r"
#: Symbols of a turn: a letter for its role (system, user, assistant, other) and fault.
ROLES, FAULTS = "sua", ("sound", "truncated", "blank", "duplicate")
LETTERS = "abcdefghijklmnop"
_FIRST_RULE = 0x4E00
#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The turn that may be inserted after each state.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NEVER = 1 << 60


def _of(faults: str) -> str:
    return "[" + "".join(LETTERS[r * 4 + FAULTS.index(f)] for r in range(4) for f in faults.split()) + "]"


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """(state, cost, edits) after inserting no, one or two turns."""
    for n in range(3):
        yield state, n * INSERT, "I" * n
        state = _NEXT[state]


class Step:
    """A transfer matrix: least cost from state to state, with what is needed to name the edits."""

    def __init__(self, cost: list[list[int]], order: list[list[int]], via: list[list[object]],
                 parts: tuple["Step", "Step"] | None):
        self.cost, self.order, self.via, self.parts = cost, order, via, parts

    def edits(self, start: int, end: int) -> str:
        """The edits of the cheapest way, by following the states between the parts."""
        out, todo = [], [(self, start, end)]
        while todo:
            step, i, j = todo.pop()
            if step.parts is None:
                out.append(step.via[i][j])
            else:
                m = step.via[i][j]
                todo += [(step.parts[1], m, j), (step.parts[0], i, m)]
        return "".join(out)


def _ordered(keys: list[list[object]]) -> list[list[int]]:
    """Rank of each end state's edits among those from the same start."""
    return [[sorted(row).index(key) for key in row] for row in keys]


def turn_step(letter: str) -> Step:
    """The matrix of one turn, with what may be inserted before it."""
    role, fault = divmod(LETTERS.index(letter), 4)
    best = [[(_NEVER, "")] * 4 for _ in STATES]
    for start in STATES:
        for state, cost, edits in _inserted(start):
            ways = [(state, cost + DELETE, edits + "D")]
            if FAULTS[fault] in ("sound", "truncated"):
                stays = cost + TRUNCATED * (FAULTS[fault] == "truncated")
                ways.append((_NEXT[state], stays + REROLE, edits + "R"))
                if role + 1 == _NEXT[state] or role + 1 == SYSTEM and state == NOTHING:
                    ways.append((role + 1, stays, edits + "K"))
            for end, cost_, edits_ in ways:
                best[start][end] = min(best[start][end], (cost_, edits_))
    return Step([[c for c, _ in row] for row in best], _ordered([[e for _, e in row] for row in best]),
                [[e for _, e in row] for row in best], None)


def joined_step(left: Step, right: Step) -> Step:
    """The min-plus product of two matrices.

    Edits of the same turns from the same state differ before one of them ends if they
    lead to different states, so the order of the left parts decides between ways of equal cost.
    """
    cost, via = [[_NEVER] * 4 for _ in STATES], [[0] * 4 for _ in STATES]
    for i, j in product(STATES, STATES):
        cost[i][j], _, via[i][j] = min((left.cost[i][m] + right.cost[m][j], left.order[i][m], m) for m in STATES)
    return Step(cost, _ordered([[(left.order[i][m], right.order[m][j], j) for j, m in enumerate(via[i])]
                                for i in STATES]), via, (left, right))


def cheapest_repair(symbols: str, steps: dict[str, Step]) -> tuple[int, str]:
    """(cost, edits) of a conversation given as a string of symbols."""
    costs, order, back = [0, _NEVER, _NEVER, _NEVER], [0] * 4, []
    for symbol in symbols:
        step = steps[symbol]
        ways = [min((costs[m] + step.cost[m][j], order[m], m) for m in STATES) for j in STATES]
        order = _ordered([[(rank, step.order[m][j], j) for j, (_, rank, m) in enumerate(ways)]])[0]
        costs = [cost for cost, _, _ in ways]
        back.append([m for _, _, m in ways])
    closing = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    total, _, state = min((costs[j] + n * INSERT, order[j], j) for j, n in closing.items())
    edits = ["I" * closing[state]]
    for symbol, came_from in zip(reversed(symbols), reversed(back)):
        edits.append(steps[symbol].edits(came_from[state], state))
        state = came_from[state]
    return total, "".join(reversed(edits))


def _last_sign(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))


def _text_digest() -> Column:
    return F.md5(F.coalesce("text", F.lit(""))).alias("digest")


def _role_index() -> Column:
    initial = F.substring("role", 1, 1)
    return F.coalesce(*[F.when(initial == letter, i) for i, letter in enumerate(ROLES)], F.lit(len(ROLES)))


def turn_symbols(turns: DataFrame) -> DataFrame:
    """(key, symbols) per conversation of ``turns``: one letter per turn for its role and first fault."""
    last = _last_sign(F.coalesce("text", F.lit("")))
    read = turns.select(
        F.struct("conv_id").alias("key"), "turn", "role", _text_digest(), _role_index().alias("r"),
        F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1).alias("fault"))
    placed = ordered_row_number(read, [
        F.col("key"), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("digest")], "place")
    said = F.struct(F.col("role"), F.col("digest")).alias("said")
    again = placed.groupBy("key", said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = spread_join(placed.withColumn("said", said), again, ["key", "said"], "place", "left")
    fault = F.when((F.col("fault") != 2) & (F.col("place") > F.col("first")), 3).otherwise(F.col("fault"))
    letter = F.substring(F.lit(LETTERS), F.col("r") * 4 + fault + 1, F.lit(1))
    in_order = lambda value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", value))),
                                                      lambda x: x["letter"]), "")
    runs = marked.select("key", "place", letter.alias("letter")).groupBy(
        "key", F.floor(F.col("place") / RUN).alias("run")).agg(in_order("letter").alias("letter"))
    return runs.withColumnRenamed("run", "place").groupBy("key").agg(in_order("letter").alias("symbols"))


def shared_grammar(strings: DataFrame) -> tuple[DataFrame, list[str]]:
    """``strings`` (symbols) with a column ``packed``, and the rules: each a pair and the symbol for it."""
    packed, rules = strings.withColumn("packed", F.col("symbols")), []
    for _ in range(ROUNDS):
        signs = F.split("packed", "")
        pairs = packed.where(F.length("packed") > 1).select(F.explode(F.zip_with(
            F.slice(signs, F.lit(1), F.size(signs) - 1), F.slice(signs, F.lit(2), F.size(signs) - 1),
            lambda a, b: F.concat(a, b))).alias("pair"))
        common = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(
            F.desc("n"), "pair").limit(PAIRS).collect()
        if not common:
            break
        new = [r["pair"] + chr(_FIRST_RULE + len(rules) + i) for i, r in enumerate(common)]
        rules += new
        packed = materialize(packed.withColumn("packed", F.aggregate(
            F.lit(new), F.col("packed"),
            lambda s, rule: F.replace(s, F.substring(rule, 1, 2), F.substring(rule, 3, 1)))), "packed_conversations")
    return packed, rules


def rule_steps(rules: list[str]) -> dict[str, Step]:
    """The matrix of every symbol, from the letters up."""
    steps = {letter: turn_step(letter) for letter in LETTERS}
    for left, right, symbol in rules:
        steps[symbol] = joined_step(steps[left], steps[right])
    return steps


def _repair_strings(rules: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = rule_steps(rules)
        for batch in batches:
            found = [cheapest_repair(s, steps) for s in batch["packed"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["symbols"], pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                ["symbols", "cost", "audit"])

    return run


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """How each conversation of ``turns`` (conv_id, turn, role, text) is repaired.

    Returns conv_id, the numbers of blank, duplicate and truncated turns (a turn counts
    for its first fault), ``illegal`` neighbours by role, the ``cost`` and the ``audit``:
    the edits' initials in order.
    """
    conversations = materialize(turn_symbols(turns), "conversation_symbols")
    packed, rules = shared_grammar(conversations.select("symbols").distinct())
    repairs = packed.select("symbols", "packed").mapInArrow(
        _repair_strings(rules), "symbols string, cost long, audit string")
    system, user, assistant = (f"[{LETTERS[4 * r:4 * r + 4]}]" for r in range(3))
    legal = f"{system}(?={user})|{user}(?={assistant})|{assistant}(?={user})"
    count = lambda pattern: F.regexp_count("symbols", F.lit(pattern)).cast("long")
    return spread_join(conversations, materialize(repairs, "conversation_repairs"), ["symbols"], "key").select(
        "key.conv_id", *[count(_of(fault)).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        (F.length("symbols") - 1 - count(legal)).alias("illegal"), "cost", "audit")


class _Rewriter:
    """Applies the edits of one conversation after another to its turns."""

    def __init__(self):
        self.edits, self.at, self.state = "", 0, NOTHING

    def start(self, edits: str) -> None:
        self.edits, self.at, self.state = edits, 0, NOTHING

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self.at, self.state = self.at + 1, _NEXT[self.state]
            yield ("user" if self.state == USER else "assistant"), ""

    def turn(self, role: str | None, text: str | None) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "K":
            self.state = ROLES.index(role[0]) + 1
            yield role, text
        elif edit == "R":
            self.state = _NEXT[self.state]
            yield ("user" if self.state == USER else "assistant"), text


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their conversation's edits; rows with edits stand before and after the turns."""
    repair, place = _Rewriter(), 0
    for batch in batches:
        out = []
        for conv, kind, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text"))):
            if kind == 0:
                repair.start(text)
                place = 0
            for new_role, new_text in repair.turn(role, text) if kind == 1 else repair.inserted() if kind == 2 else ():
                out.append((conv, place, new_role, new_text))
                place += 1
        conv, places, roles, texts = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(conv, batch.schema.field("conv_id").type), pa.array(places, pa.int64()),
             pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations.

    ``repairs`` comes from ``conversation_repairs``. The turns of a conversation come out
    of one task, together and in order. They pass through it as a stream, so that
    a conversation of any length fits.
    """
    nothing = F.lit(None)
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role",
                        _text_digest(), "text")
    edits = repairs.select("conv_id", F.explode(F.array(F.lit(0), F.lit(2))).alias("kind"), nothing.cast("long").alias("turn"),
                           nothing.cast("string").alias("role"), nothing.cast("string").alias("digest"),
                           F.when(F.col("kind") == 0, F.col("audit")).alias("text"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.union(edits).repartition("conv_id").sortWithinPartitions(
        F.col("conv_id"), F.col("kind"), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(),
        F.col("digest")).mapInArrow(_rewrite, f"conv_id {id_type}, place long, role string, text string")
