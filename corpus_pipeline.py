"""Prepare a document table for training a language model, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return them with their columns unchanged.  ``run`` chains the stages and
stores each result, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.byte_bpe import encode_documents
from clickwise.llm.decontamination import find_leaks
from clickwise.llm.language import UNDETERMINED, identify, train_on_sample
from clickwise.llm.near_dup import near_duplicates
from clickwise.operators.graph import stored
from clickwise.session import scratch_dir


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document as one value ``document`` beside the columns that a stage
    needs, so that no column of the table clashes with those of the stage."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: NULL texts and those without letters.
    A table without any label trains no model; its other texts stay."""
    model = train_on_sample(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(_whole(docs, "text"), model)
    return known.where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.
    Of rows that repeat id and text one stays; a row without id otherwise stays."""
    groups = near_duplicates(docs)
    rest = stored(groups.where("NOT kept").select("doc_id").distinct(), scratch_dir(spark, "repeated-documents"))
    left = _whole(docs, "doc_id", "text").join(rest, "doc_id", "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(F.lit(0)))
        left = left.withColumn("copy", copy).where("copy = 1")
    return left.select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = stored(leaks.select("doc_id").distinct(), scratch_dir(spark, "leaking-documents"))
    return _whole(docs, "doc_id").join(found, "doc_id", "left_anti").select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_documents(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
