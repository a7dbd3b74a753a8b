"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on the documents that the stage before it kept, and all but
the last return the columns of ``documents``. Between stages the documents are
written as Parquet, so a lost executor never repeats an earlier stage.

Further columns are passed on as they are, whatever their names: while a stage
runs, they have names that none of its operators uses.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.language import NONE, fit_language_model, identify_languages
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.secrets import find_secrets, redact_secrets
from quarry.llm.substring_dedup import remove_repeated_passages
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*docs.columns)


def _passing_on_columns(stage):
    """Hide the columns that ``stage`` doesn't know from it."""
    known = ("doc_id", "text", "lang", "source", "n_chars")

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = {c: c if c in known else f"passed_on_{i}" for i, c in enumerate(docs.columns)}
        kept = stage(spark, docs.select(*[F.col(f"`{c}`").alias(name) for c, name in hidden.items()]), sf_dir)
        return kept.select(*[F.col(name).alias(c) for c, name in hidden.items()])

    return run_stage


@_passing_on_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language, such as bare numbers and signs, and empty ones."""
    found = identify_languages(docs, fit_language_model(docs), F.col("text"), F.col("lang"), F.col("source"))
    return found.filter(F.col("language") != NONE).select(*docs.columns)


@_passing_on_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without an id stay.

    Of rows that share the first id, the one whose columns have the smallest hash stays.
    """
    firsts = group_near_duplicates(docs.filter("doc_id is not null")).filter("doc_id = group_id")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns)))
    firsts = firsts.withColumn("place_in_id", place).filter("place_in_id = 1").select(*docs.columns)
    return firsts.unionByName(docs.filter("doc_id is null"))


@_passing_on_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 50 words that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).filter("n_removed = 0 or n_removed < n_words")
    return _with_text_of(cut, docs)


@_passing_on_columns
def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each secret."""
    return _with_text_of(redact_secrets(find_secrets(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them go to the cluster's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
