"""License scans: exact phrases, and a set-similarity join with license notices.

Two things are found in every text, with built-in functions only:

* *Phrases* such as "mit license", wherever their words stand consecutively.
* *Notices*: blocks that hold at least ``CONTAINMENT`` of the distinct words of a
  known license notice, in any order and with any additions, and among them the words
  that tell it from other licenses, side by side. Every line is a block, and so is
  every line with the words after it that a wrapped notice can reach.

The second is a set-similarity join that misses no qualifying block yet compares
few. Words are ordered by how often they occur in the whole corpus, rarest first.
A block that holds enough of a notice must hold one of the notice's few rarest
words (prefix filter), must have enough words in common with the notices at all
(length filter), and from the first common word on both sides must have enough
words left (positional filter). Only the remaining pairs have their words
intersected. Of several notices in a block all count whose words there don't
all belong to a better contained or longer one too.

The notices are a parameter and few; their words alone are broadcast.

Defined results for odd input: null and empty texts have no words, places or
labels and score 0; repeated rows each get their row, and rows without doc_id or with
a repeated one get what their own text holds; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import row_key
from starmart.storage import materialize

#: Phrases that name a license, and the label of each.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Usual wordings of license notices, lower case and without punctuation: the label of each, and
#: the words that must stand together in a block, because other notices differ in them only.
NOTICES = {
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit", "free of charge"),
    "licensed under the apache license version 2 0": ("apache", "apache"),
    "this work is licensed under the gnu general public license version 3": ("gpl", "general public"),
    "you can redistribute it and or modify it under the terms of the gnu general public license": ("gpl", "gnu general public"),
    "licensed under cc by 4 0": ("cc-by", "cc by 4"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "cc by sa"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "cc by nc 4"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd", "source and binary"),
    "this source code form is subject to the terms of the mozilla public license": ("mpl", "mozilla public"),
    "all rights reserved": ("all-rights-reserved", "all rights reserved"),
    "all rights reserved no part of this publication may be reproduced": ("all-rights-reserved", "rights reserved"),
}
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in order."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(spaced != "", F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def places(words: Column, phrase: str) -> Column:
    """Positions in ``words``, from 0, where the words of ``phrase`` stand consecutively."""
    parts = phrase.split()
    found = F.filter(F.sequence(F.lit(0), F.size(words)),
                     lambda i: reduce(and_, [F.get(words, i + k) == p for k, p in enumerate(parts)]))
    everywhere = reduce(and_, [F.array_contains(words, p) for p in parts])
    return F.when(everywhere, found).otherwise(F.array().cast("array<int>"))


def _needed(notice: str, containment: float) -> int:
    """Distinct words of ``notice`` that a block must hold."""
    return math.ceil(containment * len(set(notice.split())) - 1e-9)


def _scan(docs: DataFrame, phrases: dict[str, str], notices: dict[str, tuple[str, str]], containment: float) -> DataFrame:
    """The one pass over all texts.

    Per document the places of each phrase (p0, p1, ...), its words that occur in
    notices, and its text if those are enough for some notice: a block can't hold
    more than its document.
    """
    vocabulary = F.lit(sorted({w for n in notices for w in n.split()}))
    held = docs.select(row_key().alias("row"), "doc_id", "text", words(F.col("text")).alias("w")).select(
        "*", F.array_intersect(vocabulary, "w").alias("held"))
    enough = reduce(or_, [F.size(F.array_intersect("held", F.lit(n.split()))) >= _needed(n, containment)
                          for n in notices])
    least = min(_needed(n, containment) for n in notices)
    return held.select(
        "row", "doc_id", F.size("w").cast("long").alias("n_words"), "held",
        *[places(F.col("w"), p).alias(f"p{k}") for k, p in enumerate(phrases)],
        F.when((F.size("held") >= least) & enough, F.col("text")).alias("text"))


def _prefix_index(scanned: DataFrame, notices: dict[str, tuple[str, str]], containment: float) -> tuple[list[str], DataFrame]:
    """All words of the notices, rarest in the corpus first, and the notices by their rarest words.

    Of a notice with n words of which k must be there, any k include one of the
    n - k + 1 rarest. Words stand for their places in the list.
    """
    times = {r["w"]: r["n"] for r in scanned.select(F.explode("held").alias("w")).groupBy("w").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    ordered = sorted({w for n in notices for w in n.split()}, key=lambda w: (times.get(w, 0), w))
    entries = []
    for notice, (label, telling) in notices.items():
        ranks, needed = sorted(ordered.index(w) for w in set(notice.split())), _needed(notice, containment)
        entries += [F.struct(F.lit(rank).alias("rank"), F.lit(at).alias("at"), F.lit(needed).alias("needed"),
                             F.lit(label).alias("label"), F.lit(f" {telling} ").alias("telling"), F.lit(ranks).alias("notice"))
                    for at, rank in enumerate(ranks[:len(ranks) - needed + 1])]
    return ordered, scanned.sparkSession.range(1).select(F.inline(F.array(*entries)))


def _blocks(text: Column, reach: int) -> Column:
    """The lines of ``text``, and each line together with up to ``reach`` words after it."""
    word, other = r"[0-9A-Za-z\x{80}-\x{10FFFF}]", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"
    wrapped = rf"(?md)^(?=([^\n]*+(?:{other}++{word}++){{1,{reach}}}))"
    return F.concat(F.split(text, "\n"), F.regexp_extract_all(text, F.lit(wrapped), F.lit(1)))


def _notice_matches(scanned: DataFrame, notices: dict[str, tuple[str, str]], containment: float) -> DataFrame:
    """(row, label, score): notices of which a block holds at least ``containment``.

    A notice is left out where a better one in the same block has all of its words.
    """
    ordered, index = _prefix_index(scanned, notices, containment)
    blocks = scanned.where(F.col("text").isNotNull()).select("row", F.posexplode(
        _blocks(F.col("text"), max(len(n.split()) for n in notices))).alias("block", "text"))
    spoken = blocks.select("row", "block", words(F.col("text")).alias("w"))
    known = spoken.select("row", "block", F.concat(F.lit(" "), F.array_join("w", " "), F.lit(" ")).alias("said"), F.transform(
        F.array_intersect(F.lit(ordered), "w"), lambda w: F.array_position(F.lit(ordered), w).cast("int") - 1).alias("held"))
    # At least place and at words precede the common one; no more can be shared than either side has.
    possible = F.least(F.size("held") - F.col("place"), F.size("notice") - F.col("at")) + F.least("place", "at")
    met = known.select("*", F.posexplode("held").alias("place", "rank")).join(F.broadcast(index), "rank").where(
        (F.size("held") >= F.col("needed")) & (possible >= F.col("needed")) & F.contains("said", "telling"))
    common = F.array_intersect("held", "notice")
    match = F.struct((F.size(common) / F.size("notice")).alias("score"), F.size("notice").alias("size"), "label",
                     common.alias("common"))
    # At most one match per notice.
    matches = met.where(F.size(common) >= F.col("needed")).groupBy("row", "block").agg(
        F.collect_set(match).alias("matches"))
    covered = lambda a: F.exists("matches", lambda b: (b > a) & (F.size(F.array_except(a["common"], b["common"])) == 0))
    return matches.select("row", F.explode(F.filter("matches", lambda a: ~covered(a))).alias("match")).select(
        "row", "match.label", "match.score")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Phrase places and license labels per row of ``docs`` (doc_id, text).

    ``labels`` has those of phrases and notices; ``score`` is the best containment
    of a notice, and 1 where a phrase stands.
    """
    scanned = materialize(_scan(docs, phrases, notices, containment), "license_scan")
    noticed = _notice_matches(scanned, notices, containment).groupBy("row").agg(
        F.collect_set("label").alias("noticed"), F.max("score").alias("best"))
    found = [F.col(f"p{k}") for k in range(len(phrases))]
    every, none = F.concat(*found), F.array().cast("array<string>")
    named = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.size(c) > 0, label) for c, label in zip(found, phrases.values(), strict=True)])))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return scanned.join(noticed, "row", "left").select(
        "doc_id", "n_words", F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.array_union(named, F.coalesce("noticed", none))).alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark, source_dir: str) -> DataFrame:
    """Licenses that every document names or is under."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
