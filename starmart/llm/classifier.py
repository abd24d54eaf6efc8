"""Text quality by a factorisation machine.

A text's features are its words, hashed into ``BUCKETS`` buckets, statistics of its
structure, and its recorded length as metadata. The machine scores single features
and, through a few latent factors each, their pairs: that capitals matter more in a
text full of symbols, say. The sum over all pairs is half of the difference between
the squared sum and the sum of squares per factor, so scoring takes time linear in
the features that a text has.

The model is fitted to at most about ``TRAINING_ROWS`` labelled documents, drawn by
a hash of doc_id; every document is scored.

Defined results for odd input: null and empty texts are scored on their structure;
equal texts of equal recorded length get equal scores; labels other than 0 and 1
are ignored; if the labels hold less than two classes, every score is the share of
good labels, or 0.5 without any; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.textstats import counts_column
from starmart.storage import materialize

TRAINING_ROWS = 20_000
BUCKETS = 1024
FACTORS = 4


def _structure() -> dict[str, Column]:
    share = lambda part, whole: F.col(f"counts.{part}") / F.greatest(F.col(f"counts.{whole}"), F.lit(1))
    return {
        "length": F.log1p("counts.n_words"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "letters": share("n_letters", "word_chars"),
        "capitals": share("n_capitals", "n_letters"),
        "sentence_ends": share("n_sentence_ends", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_phrases": share("n_repeat_words", "n_words"),
        "variety": share("n_distinct_words", "n_words"),
        "recorded_length": F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))),
    }


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The inputs of the model per row of ``docs`` (text, n_chars), and the columns to ``keep``."""
    counted = docs.select(*keep, "n_chars", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "counts", counts_column())
    return counted.select(*keep, F.split(F.lower("text"), r"\s+").alias("words"),
                          *[c.cast("double").alias(k) for k, c in _structure().items()])


def fit_quality_model(labelled: DataFrame) -> PipelineModel:
    """Fit the machine to ``features`` with a ``label`` of 0 or 1."""
    return Pipeline(stages=[
        HashingTF(numFeatures=BUCKETS, inputCol="words", outputCol="buckets"),
        Normalizer(inputCol="buckets", outputCol="vocabulary"),
        VectorAssembler(inputCols=list(_structure()), outputCol="raw"),
        StandardScaler(withMean=True, inputCol="raw", outputCol="structure"),
        VectorAssembler(inputCols=["vocabulary", "structure"], outputCol="features"),
        FMClassifier(factorSize=FACTORS, maxIter=40, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=1),
    ]).fit(labelled)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text, n_chars).

    ``labels`` (doc_id, quality) are those to learn from; ``score`` is the
    probability of quality 1.
    """
    usable = labels.where(F.col("quality").isin(0, 1))
    counts = {r["quality"]: r["n"] for r in usable.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    prior = F.lit(counts.get(1, 0) / total if total else 0.5)
    if len(counts) < 2:
        return docs.select("doc_id", prior.alias("score"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = materialize(usable.where(draw < TRAINING_ROWS / total).select(
        "doc_id", F.col("quality").cast("double").alias("label")), "quality_labels")
    sample = materialize(features(docs.join(F.broadcast(drawn), "doc_id"), "label"), "quality_training")
    if sample.select("label").distinct().count() < 2:
        return docs.select("doc_id", prior.alias("score"))
    scored = fit_quality_model(sample).transform(features(docs, "doc_id"))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))


def document_quality_scores(spark, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
