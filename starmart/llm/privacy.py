"""Personal data: direct identifiers, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and check digit. Blotting them out is not enough if the words around them
still tell whose they are, so the corpus is asked what it reveals
(information-theoretic sanitisation): a term reveals an identifier to the extent
that documents with the term also hold the identifier. That share is expressed as
the part of the identifier's information content that the term discloses,
PMI(identifier; term) / IC(identifier), which is 1 when the term occurs with the
identifier only. Terms that disclose enough are generalised, those that disclose
nearly all are removed, in the documents that hold the identifier; all other
documents stay as they are.

All terms of the documents that hold an identifier are candidates, wherever they
stand, if they occur with it in ``SUPPORT`` different texts: what occurs with it
once is coincidence, and texts of the same terms in the same order are copies of one.

Built-in functions only.

Defined results for odd input: null and empty texts hold nothing; repeated rows
each get their row, with or without doc_id; an identifier held by every document has
no information to disclose, and no term is removed for it; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import row_key
from starmart.operators.skew import spread_join
from starmart.storage import materialize

#: Patterns of the identifiers. They match what the plain patterns in the comments match, but a
#: run of characters is tried once rather than from each of its characters.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+){3}
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Usual notations of numbers. Where two numbers stand side by side, the patterns above
#: take them for one that is too long; these then tell them apart.
NOTATIONS = {
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
}
#: Different texts in which a term and an identifier must occur together.
SUPPORT = 3
#: Disclosed part of an identifier's information from which a term is generalised or removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Matches, and characters, of a text that are handled together.
BLOCK, PIECE = 256, 512
_TERM = r"\p{L}+"
_NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def term(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + term(i))
    return total % 10 == 0


#: What a match of each pattern must fulfil besides.
CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` names it in a lambda."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` what ``combine`` makes of zero and all values before it.

    ``combine`` is associative. An array can only grow by being copied, so the values are
    taken in blocks: the work stays nearly linear in their number.
    """
    def before(some: Column, start: Column, summed: Callable[[Column], Column]) -> Column:
        return F.aggregate(some, F.struct(start.alias("now"), F.array().cast("array<int>").alias("all")), lambda acc, x: F.struct(
            combine(acc["now"], summed(x)).alias("now"), F.concat(acc["all"], F.array(acc["now"])).alias("all")),
            lambda acc: acc["all"])

    total = lambda block: F.aggregate(block, F.lit(0), combine)
    blocks = _with(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, F.lit(BLOCK))))
    return _with(blocks, lambda all_blocks: F.flatten(F.zip_with(
        all_blocks, before(all_blocks, F.lit(0), total), lambda block, start: before(block, start, lambda x: x))))


def spans(text: Column, pattern: Column, matches: Column, kind: str, rank: int) -> Column:
    """Where the ``matches`` of ``pattern`` stand: code points from 0, end exclusive.

    The texts between the matches come from splitting at the pattern, so each
    match starts where all texts and matches before it end.
    """
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lambda gap: F.length(gap))
    steps = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = _with(steps, lambda all_steps: F.zip_with(
        all_steps, running(F.transform(all_steps, lambda x: x["gap"] + F.length(x["value"])), lambda a, b: a + b),
        lambda x, at: F.struct((at + x["gap"]).alias("start"), F.lit(rank).alias("rank"),
                               (at + x["gap"] + F.length(x["value"])).alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(_NO_SPANS))


def _passing(found: Column, kind: str) -> Column:
    return F.filter(found, lambda s: CHECKS[kind](s["value"]))


def _of_kind(found: Column, kind: str) -> Column:
    return F.filter(found, lambda s: s["kind"] == kind)


def identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with the identifiers of each text, by start, then kind.

    ``found`` has those that the patterns find, ``beside`` the ones that they miss
    because several numbers stand side by side.
    """
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<string>")
    matched = docs.withColumns({f"_{kind}": F.when(
        F.contains(text, F.lit("@")) if kind == "email" else F.lit(True),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none) for kind, pattern in PATTERNS.items()})
    ranks = {kind: rank for rank, kind in enumerate(PATTERNS)}
    each = [_passing(spans(text, F.lit(pattern), F.col(f"_{kind}"), kind, ranks[kind]), kind)
            for kind, pattern in PATTERNS.items()]
    kept = matched.withColumn("found", F.array_sort(F.concat(*each)))
    dropped = F.size("found") < sum((F.size(f"_{kind}") for kind in PATTERNS), F.lit(0))
    again = kept.withColumns({f"_{kind}": F.when(
        dropped, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none) for kind, pattern in NOTATIONS.items()})
    more = [_passing(spans(text, F.lit(pattern), F.col(f"_{kind}"), kind, ranks[kind]), kind)
            for kind, pattern in NOTATIONS.items()]
    return again.withColumn("beside", _apart(F.array_sort(F.concat(*more)), F.col("found"))).drop(
        *[f"_{kind}" for kind in PATTERNS])


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, by start.

    An overlapping one starts before the span and ends after its start, or starts after it
    and before its end, so the furthest end before and the nearest start after it decide.
    """
    marked = lambda some, other: F.transform(some, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span")))
    furthest = lambda a, b: F.greatest(a, b)
    # Counted down from a number beyond any text, as ``running`` begins at zero.
    beyond = 2 ** 31 - 1
    ends = lambda all_spans: running(F.transform(all_spans, lambda s: F.when(s["other"], s["span"]["end"]).otherwise(0)), furthest)
    starts = lambda all_spans: F.reverse(running(F.reverse(F.transform(
        all_spans, lambda s: F.when(s["other"], beyond - s["start"]).otherwise(0))), furthest))
    free = _with(F.array_sort(F.concat(marked(spans, False), marked(others, True))), lambda all_spans: F.zip_with(
        F.zip_with(all_spans, ends(all_spans), lambda s, end: F.when(~s["other"] & (end <= s["start"]), s["span"])),
        starts(all_spans), lambda span, start: F.when(beyond - start >= span["end"], span)))
    return F.when(F.size(spans) == 0, spans).when(F.size(others) == 0, F.array_sort(spans)).otherwise(
        F.filter(free, lambda span: span.isNotNull()))


def _terms(text: Column) -> Column:
    """Distinct lower-cased terms of ``text``, in the order in which they first occur."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _scanned(docs: DataFrame) -> DataFrame:
    """(row, doc_id, found, beside, held, terms): ``held`` has the distinct identifiers, ``terms`` those of texts with any."""
    return identifiers(docs.select("doc_id", "text")).select(
        row_key().alias("row"), "doc_id", "found", "beside",
        F.array_distinct(F.transform("found", lambda s: F.lower(s["value"]))).alias("held"),
        F.when(F.size("found") > 0, _terms(F.col("text"))).alias("terms"))


def revealing_terms(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(identifier, term, disclosure) of terms that disclose at least ``GENERALISE``."""
    held = scanned.select("row", F.explode("held").alias("identifier"), "terms")
    holders = held.groupBy("identifier").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= SUPPORT)
    texts = spread_join(held, holders, ["identifier"], "row").groupBy("identifier", "holders", "terms").agg(
        F.count(F.lit(1)).alias("copies"))
    # Written, so that the planner knows how few they are.
    pairs = materialize(texts.select("identifier", "holders", "copies", F.explode("terms").alias("term")).groupBy(
        "identifier", "holders", "term").agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts")
    ).where(F.col("texts") >= SUPPORT), "identifier_terms")
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    # Counted before they are joined: some candidates are words that most documents use.
    users = words.groupBy("term").agg(F.count(F.lit(1)).alias("users"))
    information = F.log(F.lit(float(max(scanned.count(), 1))) / F.col("holders"))
    disclosure = 1 + F.log(F.col("together") / F.col("users")) / F.nullif(information, F.lit(0.0))
    return spread_join(pairs, users, ["term"], "identifier").select(
        "identifier", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def _term_spans(docs: DataFrame, scanned: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, revealed): where revealing terms stand in documents that hold their identifier."""
    terms = materialize(terms, "disclosures")
    held = scanned.select("row", F.explode("held").alias("identifier"), "terms")
    # Only terms that the document has: an identifier may have many, and many holders.
    used = spread_join(held, terms.select("identifier").distinct(), ["identifier"], "row").select(
        "row", "identifier", F.explode("terms").alias("term"))
    strongest = spread_join(used, terms, ["identifier", "term"], "row").groupBy("row", "term").agg(
        F.max("disclosure").alias("d"))
    anything = lambda kind, chosen: F.coalesce(F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_list(F.when(chosen, F.col("term"))), "|"), F.lit(r")(?!\p{L})")
    ), F.lit("")).alias(kind)
    wanted = materialize(strongest.groupBy("row").agg(
        anything("general", F.col("d") < REMOVE), anything("removed", F.col("d") >= REMOVE)), "revealing_terms")
    both, text = (("general", 4), ("removed", 5)), F.coalesce("text", F.lit(""))
    empty = r"(?iu)(?<!\p{L})(?:)(?!\p{L})"
    met = docs.select(row_key().alias("row"), "text").join(wanted, "row").withColumns({f"_{kind}": F.when(
        F.col(kind) != empty, F.regexp_extract_all(text, F.col(kind), F.lit(0))).otherwise(
        F.array().cast("array<string>")) for kind, _ in both})
    return met.select("row", F.concat(*[spans(text, F.col(kind), F.col(f"_{kind}"), kind, rank)
                                        for kind, rank in both]).alias("revealed")).dropDuplicates(["row"])


def personal_data(docs: DataFrame) -> DataFrame:
    """(row, doc_id, found, spans) per row of ``docs`` (doc_id, text).

    ``row`` is its ``row_key``. ``found`` holds what the identifiers' patterns find;
    ``spans`` these, identifiers that stand side by side, and the revealing terms that
    don't overlap one, of kinds ``general`` and ``removed``.
    """
    scanned = materialize(_scanned(docs), "identifiers")
    revealed = _term_spans(docs, scanned, revealing_terms(docs, scanned))
    terms = F.coalesce("revealed", F.array().cast(_NO_SPANS))
    every = F.concat("found", "beside")
    return scanned.join(revealed, "row", "left").select(
        "row", "doc_id", "found", F.array_sort(F.concat(every, _apart(terms, every))).alias("spans"))


def written(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """``text`` with a bracketed kind in place of every span, and nothing where a term is removed.

    ``found`` is sorted by start; of spans that overlap, the first is marked.
    """
    def mark(s: Column) -> Column:
        return F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        # Counting characters from the start of a long text for every piece would take too long.
        first = F.floor(start / PIECE).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
        return F.substring(near, start % PIECE + 1, end - start)

    def rewritten(blocks: Column) -> Column:
        done = running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.zip_with(found, done, lambda s, at: F.when(s["start"] < at, "").otherwise(
            F.concat(piece(blocks, at, s["start"]), mark(s))))
        return F.concat(F.array_join(pieces, ""), piece(blocks, F.array_max(F.transform(found, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(found) == 0, text).otherwise(_with(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), rewritten))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of ``text`` blotted out; ``n_chars`` is set to the new length."""
    marked = materialize(personal_data(docs).where(F.size("spans") > 0).select(
        F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"]), "redactions")
    joined = docs.join(marked, row_key() == F.col("_row"), "left")
    clean = joined.withColumn("text", F.when(
        F.col("_spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_spans"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def document_personal_data(spark, source_dir: str) -> DataFrame:
    """Identifiers and revealing terms of every document."""
    found = personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    counts = [F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("found")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
