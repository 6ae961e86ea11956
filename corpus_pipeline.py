"""From raw documents to token ids: quality filter, line and near-duplicate removal, decontamination, encoding.

Every stage takes (spark, docs, folder), with all documents that the stage before kept, and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pagewise.llm import bpe_encoding, decontamination, jaccard_join, jobs, line_dedup, quality_model
from pagewise.llm.components import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return quality_model.keep_good(docs, quality_model.train_quality_model(docs, jobs.table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones have; what has no line left goes."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree in at least 80 % of their union."""
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return decontamination.decontaminate(docs, jobs.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids. The environment variable TOKENIZER_DIR names the folder of the tokenizer file."""
    return bpe_encoding.encode_documents(docs, str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
