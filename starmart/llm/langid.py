"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language is turned into a suffix automaton,
which recognises every substring of the sample. A text is parsed against it
greedily: the longest piece found in the sample is one phrase, then the next
phrase starts. Text resembles the language whose sample covers it with the fewest
phrases; as each phrase costs a pointer into the sample, phrases are weighted by
the logarithm of the sample's length, so samples of unequal length compare fairly.

All texts of a batch are stepped through the automata together, one character column
at a time. Texts are cut into windows of ``WINDOW`` bytes for this. A window goes on in
the state in which the one before it ended; as that is known late, windows are
parsed again until none starts in another state than assumed, which takes few rounds.

Only existing transitions are stored, those of all states interleaved in one array
(Aho, Sethi and Ullman's row displacement), so a language takes under 1 MB.

Defined results for odd input: a text that is null, empty or has no letter is
``und`` with score 0; so is every text if nothing labelled exists. Ties go to the
language that sorts first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes of sample text per language, and bytes taken from one document at most.
SAMPLE_BYTES = 1 << 15
EXCERPT = 1024
WINDOW = 256
#: Places tried at once for a state's transitions.
SHIFTS = 32
#: Bytes of text parsed together.
SLAB = 1 << 22
#: Byte values by symbol: letters and non-ASCII bytes stand for themselves, all else for a blank.
_FOLD = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions per state (0 is the start) of the automaton of all substrings."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return step


class Automaton:
    """The automaton of a sample with its transitions interleaved in one array.

    The transition of a state for a symbol stands at ``base[state] + symbol`` if ``owner``
    says so there. Any other symbol ends the phrase, and ``fresh`` has the state after
    the symbol as the start of a new one.
    """

    def __init__(self, sample: list[int], size: int):
        steps = suffix_automaton(sample)
        self.fresh_state = len(steps)  # after a symbol that the sample lacks: whatever comes next is a new phrase
        self.fresh = np.full(size, self.fresh_state, np.int32)
        self.fresh[list(steps[0])] = list(steps[0].values())
        steps[0] = dict(enumerate(self.fresh.tolist()))  # a text's first phrase ends none before it
        room = 4 * sum(map(len, steps)) + 2 * size + 2 * WINDOW
        free = np.ones(room, bool)
        self.base, self.owner = np.zeros(len(steps) + 1, np.int32), np.full(room, -1, np.int32)
        self.target = np.zeros(room, np.int32)
        at, shifts = 0, np.arange(SHIFTS)[:, None]
        for state in sorted(range(len(steps)), key=lambda state: -len(steps[state])):
            if len(steps[state]) < 2:
                break
            symbols = np.fromiter(steps[state], np.int32)
            # Never back to where one didn't fit: states with one transition fill the gaps.
            while not (fits := free[at + shifts + symbols].all(axis=1)).any():
                at += SHIFTS
            self._place(state, at + int(fits.argmax()), symbols, steps[state], free)
        # States with one transition fit into any gap.
        single = [(state, *next(iter(step.items()))) for state, step in enumerate(steps) if len(step) == 1]
        gaps = size + np.flatnonzero(free[size:])[:len(single)]
        if single:
            states, symbols, targets = np.array(single, np.int32).T
            self.base[states], self.owner[gaps], self.target[gaps] = gaps - symbols, states, targets
        end = int(np.flatnonzero(self.owner >= 0).max()) + size + 1
        self.owner, self.target = self.owner[:end].copy(), self.target[:end].copy()

    def _place(self, state: int, base: int, symbols: np.ndarray, step: dict[int, int], free: np.ndarray) -> None:
        self.base[state] = base
        free[base + symbols] = False
        self.owner[base + symbols] = state
        self.target[base + symbols] = list(step.values())

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after the symbols, and where a phrase ended before them."""
        at = self.base.take(states) + symbols
        ended = self.owner.take(at) != states
        return np.where(ended, self.fresh.take(symbols), self.target.take(at)), ended


@dataclass
class LanguageModel:
    """Per language an automaton and the price of a phrase."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[Automaton]
    prices: list[float]

    @classmethod
    def train(cls, samples: dict[str, bytes]) -> LanguageModel:
        folded = {k: _FOLD[np.frombuffer(v, np.uint8)] for k, v in sorted(samples.items()) if v}
        used = np.unique(np.concatenate([*folded.values(), np.array([32], np.uint8)]))
        symbols = np.full(256, len(used), np.int32)  # the last symbol stands for bytes of no sample
        symbols[used] = np.arange(len(used))
        return cls(list(folded), symbols[_FOLD], [Automaton(symbols[s].tolist(), len(used) + 1) for s in folded.values()],
                   [math.log2(len(s) + 1) for s in folded.values()])

    def phrases(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """(languages, texts): phrases of each of the texts that lie one after another in ``text``."""
        starts = np.concatenate([[0], ends[:-1]])
        windows = -(-(ends - starts) // WINDOW)
        owner = np.repeat(np.arange(len(ends)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = starts[owner] + WINDOW * place
        length, codes = np.minimum(ends[owner] - begin, WINDOW), self.symbols[text]
        out = np.zeros((len(self.automata), len(ends)))
        for found, automaton in zip(out, self.automata, strict=True):
            first = np.where(place == 0, 0, automaton.fresh_state).astype(np.int32)
            last, count = np.zeros(len(begin), np.int32), np.zeros(len(begin), np.int64)
            todo = np.arange(len(begin))
            while len(todo):
                last[todo], count[todo] = _parse(automaton, codes, begin[todo], length[todo], first[todo])
                after = todo[(todo + 1 < len(place))] + 1
                after = after[(place[after] > 0) & (first[after] != last[after - 1])]
                first[after], todo = last[after - 1], after
            found[:] = np.bincount(owner, count + (place == 0), len(ends))
        return out

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """(lang, score) of each UTF-8 text; null and empty texts are undetermined.

        The score is the share of the winner among all languages' inverse costs.
        """
        lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        values = [t.as_py() or b"" for t in texts]
        lengths = np.array([len(v) for v in values], np.int64)
        slab = np.cumsum(lengths) // SLAB
        for s in np.unique(slab) if self.automata else ():
            rows = np.flatnonzero((slab == s) & (lengths > 0))
            if not len(rows):
                continue
            joined = np.frombuffer(b"".join([values[r] for r in rows]), np.uint8)
            cost = self.phrases(joined, np.cumsum(lengths[rows])) * np.array(self.prices)[:, None]
            best = cost.argmin(axis=0)
            score[rows] = (1 / cost.min(axis=0)) / (1 / cost).sum(axis=0)
            for r, k in zip(rows, best, strict=True):
                lang[r] = self.languages[k]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])


def _parse(automaton: Automaton, codes: np.ndarray, begin: np.ndarray, length: np.ndarray,
           states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state at the end of each window, and how many phrases ended in it."""
    order = np.argsort(-length, kind="stable")
    begin, length, states = begin[order], length[order], states[order]
    counts = np.zeros(len(begin), np.int64)
    for i, n in enumerate(np.searchsorted(-length, -np.arange(WINDOW), side="left")):  # windows longer than i
        if not n:
            break
        states[:n], ended = automaton.step(states[:n], codes[begin[:n] + i])
        counts[:n] += ended
    back = np.argsort(order)
    return states[back], counts[back]


def labelled_samples(labelled: DataFrame) -> dict[str, bytes]:
    """At most about ``SAMPLE_BYTES`` of text per language from (doc_id, text, lang).

    An excerpt from anywhere in up to a few hundred documents per language, drawn by
    a hash of doc_id. The bound holds per language, so the driver receives an amount that
    grows with the number of languages only.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    wanted = 4 * SAMPLE_BYTES // EXCERPT
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, wanted / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    rows = usable.where(draw < share).select(
        "lang", F.lower(F.substring(F.col("text"), start, F.lit(EXCERPT))).cast("binary").alias("text"), draw.alias("draw")).collect()
    drawn = [(r["lang"], bytes(r["text"])) for r in sorted(rows, key=lambda r: (r["draw"], r["text"]))]
    return _joined(_told_alike(drawn[::2], drawn[1::2]) + _told_alike(drawn[1::2], drawn[::2]), SAMPLE_BYTES)


def _joined(excerpts: list[tuple[str, bytes]], most: int) -> dict[str, bytes]:
    """One sample per language of ``most`` bytes at most from (lang, text)."""
    samples: dict[str, bytes] = {}
    for lang, text in excerpts:
        samples[lang] = (samples.get(lang, b"") + b" " + text)[:most]
    return samples


def _told_alike(excerpts: list[tuple[str, bytes]], others: list[tuple[str, bytes]]) -> list[tuple[str, bytes]]:
    """Those ``excerpts`` that the ``others`` don't place in another language than their label.

    A text may quote another language at any place, which its label doesn't tell.
    """
    model = LanguageModel.train(_joined(others, SAMPLE_BYTES // 4))
    found = model.identify(pa.array([text for _, text in excerpts], pa.binary())).field("lang").to_pylist()
    return [(lang, text) for (lang, text), told in zip(excerpts, found, strict=True)
            if told == lang or lang not in model.languages]


def language_column(spark, model: LanguageModel, text: str = "text") -> Column:
    """Struct (lang, score) of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return shared.value.identify(texts)

    letters = F.when(F.col(text).rlike(r"\p{L}"), F.lower(text))
    return identify(letters.cast("binary"))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learnt from ``labelled`` (doc_id, text, lang)."""
    model = LanguageModel.train(labelled_samples(labelled))
    found = docs.withColumn("_language", language_column(docs.sparkSession, model))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def document_languages(spark, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs.select("doc_id", "text"), docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no letter, with the identified language of each as ``lang``.

    A bounded sample of the labels that ``docs`` has is learnt from. Wrong labels of other
    texts are put right; a text of the sample resembles its own label most. If there are
    no labels, ``lang`` stays null.
    """
    told = docs.where(F.col("text").rlike(r"\p{L}"))
    model = LanguageModel.train(labelled_samples(docs)) if docs.where(F.col("lang").isNotNull()).head(1) else None
    if model is None or not model.languages:
        return told
    return told.withColumn("lang", language_column(docs.sparkSession, model)["lang"]).select(*docs.columns)
