"""Mixing sources to target weights by Poisson replication.

To make sources appear in given proportions, a source with target weight w, out of
n documents of its own, must be seen w * total / n times on average. Each document
is repeated by a Poisson count of that mean: a hash of the document and a seed is a
uniform draw, and the count is where the draw falls in the Poisson distribution.
No task needs to know what others drew, so a rerun of a lost task repeats the same
counts, and the shares hold at any size. The copies are then dealt over all
partitions and sorted by another hash, which is a random order of the whole result.

Built-in functions only.

Defined results for odd input: documents without a source are a source of their
own; documents without a doc_id, or with the same one, are drawn by all their columns,
so only rows that are equal in everything are drawn alike; given sources that don't occur leave their share
to the others; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import SPREAD
from starmart.storage import materialize

SEED = 42
#: Exponent by which sources without a given share divide the rest: 1 keeps their
#: relative sizes, 0 makes them equal.
TEMPER = 0.5


def poisson_thresholds(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ..., up to where double precision ends."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    log_mean = F.log(mean)
    start = F.struct(F.array().cast("array<double>").alias("sums"), (-mean).alias("log_p"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        F.sequence(F.lit(1), most), start,
        lambda acc, k: F.struct(
            F.concat(acc["sums"], F.array(acc["sum"] + F.exp(acc["log_p"]))).alias("sums"),
            (acc["log_p"] + log_mean - F.log(k)).alias("log_p"),
            (acc["sum"] + F.exp(acc["log_p"])).alias("sum")),
        lambda acc: acc["sums"])


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def weighted_sizes(sizes: DataFrame, shares: dict[str, float], temper: float) -> DataFrame:
    """(source, n, weight) of (source, n): the given share, or a part of what these leave."""
    left = 1 - sum(shares.values())
    if left < -1e-9 or min(shares.values(), default=0) < 0:
        raise ValueError("shares must be positive and sum to 1 at most")
    given = F.create_map(*[F.lit(x) for k, w in shares.items() for x in (k, float(w))]
                         )[F.col("source")] if shares else F.lit(None).cast("double")
    size = F.pow("n", F.lit(float(temper)))
    others = sizes.where(given.isNull()).agg(F.sum(size)).first()[0] or 1.0
    return sizes.withColumn("weight", F.coalesce(given, size * max(left, 0.0) / others))


def repetition_rates(docs: DataFrame, shares: dict[str, float], temper: float, total: int | None) -> DataFrame:
    """(_source, _sub, _thresholds) for every sub-key of a source that occurs.

    Documents are dealt over ``SPREAD`` sub-keys of their source, so that the join
    with the rates never gathers a large source in one task.
    """
    dealt = docs.groupBy("source", _sub_key().alias("_sub")).agg(F.count(F.lit(1)).alias("n"))
    dealt = materialize(dealt, "source_sizes")
    sizes = weighted_sizes(dealt.groupBy("source").agg(F.sum("n").alias("n")), shares, temper)
    whole = sizes.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    mean = F.col("weight") * (whole["n"] if total is None else total) / (F.lit(whole["weight"]) * F.col("n"))
    rates = sizes.select(F.col("source").alias("_source"), poisson_thresholds(mean).alias("_thresholds"))
    return materialize(dealt.join(rates, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", "_sub", "_thresholds"), "repetition_rates")


def _sub_key() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")


def mix_sources(docs: DataFrame, shares: dict[str, float] | None = None, temper: float = TEMPER,
                total: int | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, source, ...) repeated and shuffled so that sources meet their target weights.

    ``shares`` maps sources to their parts of the result; the others divide the rest
    by their sizes to the power ``temper``. About ``total`` rows come out, by default
    as many as go in.
    """
    rates = repetition_rates(docs, shares or {}, temper, total)
    # The planner knows the written table's size: it broadcasts few rates and
    # shuffles by (source, sub-key) for many.
    row = F.xxhash64(*docs.columns).alias("_row")
    drawn = docs.select("*", row).join(rates, docs["source"].eqNullSafe(rates["_source"]) & (_sub_key() == F.col("_sub")))
    draw = uniform("_row", seed=seed)
    # As many copies as cumulative probabilities are passed by the draw.
    times = F.size(F.filter("_thresholds", lambda p: p <= draw))
    copies = drawn.withColumn("_copy", F.explode(F.sequence(F.lit(0), times))).where(F.col("_copy") > 0)
    place = F.xxhash64(F.lit(seed + 1), "_row", "_copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select(*docs.columns)


def mixed_documents(spark, source_dir: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less and small ones more."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
