"""Text quality by weak supervision: rules vote, and their accuracies are estimated.

Each rule looks at one statistic of a text and votes good, bad or abstains. No
rule decides alone and none needs labels: expectation-maximisation over the votes
of the whole corpus estimates how often each rule votes either way on good and on
bad texts, and each text gets the posterior probability of being good.

The estimation needs only how often each combination of votes occurs, at most
3 ** rules rows, so it runs on any corpus size; the estimates then score every
text as a sum of log odds. Texts that are too short or mostly repetition fail
beforehand and stay out of the estimation: they are so many and so alike that the
two groups found would be those texts and all others.

Defined results for odd input: null and empty texts have all counts zero, on which
every rule abstains or votes bad; texts with equal counts get equal verdicts; an
empty corpus gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.textstats import counts_column
from starmart.storage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """The rules, as vote columns over the counts of a text."""
    length = _share("word_chars", "n_words")
    symbols, capitals = _share("n_symbols", "n_words"), _share("n_capitals", "n_letters")
    lines, repeats = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words")
    ends = _share("n_sentence_ends", "n_words")
    # Longer texts repeat more words; the ratio of the logarithms hardly depends on length.
    variety = F.log(F.greatest("n_distinct_words", F.lit(1))) / F.log(F.greatest("n_words", F.lit(2)))
    letters = _share("n_letters", "word_chars")
    return {
        "word_length": _vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "few_symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "letters": _vote(letters, letters > 0.9, letters < 0.8),
        "few_capitals": _vote(capitals, capitals < 0.2, capitals > 0.4),
        "own_lines": _vote(lines, lines < 0.05, lines > 0.3),
        "own_phrases": _vote(repeats, repeats < 0.15, repeats > 0.4),
        "sentences": _vote(ends, ends.between(0.02, 0.3), ends > 0.6),
        "variety": _vote(variety, variety > 0.7, variety < 0.5),
    }


def estimate(patterns: np.ndarray, times: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of a good text, and per rule and vote (bad, abstain, good) what it adds.

    ``patterns`` (combinations, rules) holds votes, ``times`` how often each
    combination occurs. Starts from rules that are right more often than not, bad
    votes weighing more because rules cast them on clear signs only.
    """
    good = 1 / (1 + np.exp(-np.where(patterns < 0, 3 * patterns, patterns).sum(axis=1).astype(float)))
    for _ in range(steps):
        before = good
        share, likely = np.average(good, weights=times), []
        for weight in (good * times, (1 - good) * times):
            seen = np.stack([weight @ (patterns == v) for v in (BAD, ABSTAIN, GOOD)], axis=1) + 0.01
            likely.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        prior = math.log((share + 1e-6) / (1 - share + 1e-6))
        adds = likely[0] - likely[1]
        odds = prior + adds[np.arange(patterns.shape[1]), patterns + 1].sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return prior, adds


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its counts, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of a good text. Texts that are short
    or repeat themselves beyond the fixed limits have failed whatever it says.
    """
    rules = votes()
    counted = materialize(docs.select("doc_id", counts_column().alias("c")).select("doc_id", "c.*"), "text_counts")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    voted = counted.where(~failed).select(*[v.cast("int").alias(k) for k, v in rules.items()])
    rows = voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()
    prior, adds = 0.0, np.zeros((len(rules), 3))
    if rows:
        table = np.array(sorted(tuple(r) for r in rows))
        prior, adds = estimate(table[:, :-1], table[:, -1])
    odds = reduce(add, [F.element_at(F.array(*map(F.lit, map(float, a))), v + 2)
                        for a, v in zip(adds, rules.values(), strict=True)], F.lit(float(prior)))
    return counted.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality_verdicts(spark, source_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
