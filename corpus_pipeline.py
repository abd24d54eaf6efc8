"""From raw documents to training pieces, stage by stage.

``run`` takes the ``documents`` table through all stages. Each stage gets what the
one before it kept, as a table written to the shared folder, so a stage that fails
can be repeated from its input and the planner sees real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import langid, mixing, pieces, privacy, simhash
from starmart.storage import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return langid.drop_undetermined(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with identifiers, and the terms that reveal them, blotted out."""
    return privacy.redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs)


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
