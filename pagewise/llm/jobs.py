"""Corpus jobs over a folder of tables: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagewise.llm import (bpe_encoding, decontamination, jaccard_join, license_scan, line_dedup, private_data, quality_model,
                          quality_rules, sharding, token_alignment, vector_search, web_archives, whitening)
from pagewise.llm.components import stored
from pagewise.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document: places of names, labels, and how well a notice is covered.

    ``score`` is the best covered share of a notice, or at least 0.5 where a licence is named.
    """
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    named = F.size("mentions") > 0
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("bigint").alias("n_base"), F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"), joined(F.col("mentions.label")).alias("base_labels"),
        joined(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.greatest(F.when(named, 0.5).otherwise(0.0), F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"),
        "spans")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or an earlier place in it, already has."""
    return line_dedup.report_repeated_lines(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score of every document; a third of the labelled ones is held out from training."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and the verdict of the quality rules for every document."""
    return quality_rules.score_repetition(table(spark, folder, "documents"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind, and all spans as kind:start:end."""
    found = private_data.find_private_data(table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*private_data.FIXED_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.FIXED_KINDS), sha256(listed(fixed)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), *map(count, private_data.LEARNED_KINDS))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``tokenizer_dir`` holds the tokenizer file; by default the environment variable TOKENIZER_DIR names it.
    """
    path = str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    coded = bpe_encoding.decode_documents(bpe_encoding.encode_documents(table(spark, folder, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        sha256(F.col("decoded")).alias("decoded_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 39 for every document, by its id alone, and its place in the shard."""
    return sharding.assign_shards(table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in passages of ten or more words that benchmark items have too."""
    found = decontamination.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        sha256(ids).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree in at least 90 % of their union, directly or through others."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), width=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and read all records back."""
    out = scratch_path(spark, "archives")
    packages = stored(web_archives.write_archives(table(spark, folder, "pages"), out, min_payload=0), "packages")
    return web_archives.read_archives(packages, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), count=20)


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how common the links between their tokens are.

    ``tokenizer_dir`` holds both files; by default the environment variable TOKENIZER_DIR names it.
    """
    files = [str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name) for name in ALIGNED_FILES]
    return token_alignment.align_documents(table(spark, folder, "documents"), *files)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's values on the 32 components that explain most, uncorrelated and with unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=32)
