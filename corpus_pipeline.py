"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written as
Parquet before the next stage reads it, so a failed run can go on after the last
finished stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postlake.llm import jaccard_join, line_crf, quality_rules, substring_dedup
from postlake.llm.queries import pack_documents
from postlake.session import matching_paths, work_path
from postlake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line classifier takes for good."""
    return line_crf.good_documents(docs, read_table(spark, data_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that also stand elsewhere."""
    return substring_dedup.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's table stays in ``folder``, by default a new one in the shared checkpoint folder. A run
    that failed goes on after its last finished stage when it is started again with the same ``folder``.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = folder or work_path(spark, "corpus")
    for name, stage in STAGES:
        finished = matching_paths(spark, f"{folder}/{name}-*/_SUCCESS")
        path = finished[0].removesuffix("/_SUCCESS") if finished else f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
        if not finished:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
