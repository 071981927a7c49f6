"""The package's steps as jobs over a data folder, with the settings they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlake.llm import byte_bpe, byte_shards, embedding_dedup, jaccard_join, line_crf, packing, quality_rules, substring_dedup, token_counts, wavelet
from postlake.session import work_path
from postlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, here and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-equal vectors with the same label."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.judged(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).select(columns)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which are longer than 512."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return jaccard_join.joined(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and report what reading them gives."""
    path = work_path(spark, "token-ids")
    wavelet.write_ids(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return wavelet.stored_documents(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 35 words that also stand elsewhere."""
    return substring_dedup.removal_report(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return line_crf.scored(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again."""
    return byte_bpe.round_trip_report(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 512 to 8192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.packed(packing.document_lengths(docs, tokenizer_file("word_bpe_49k.json")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as eight contiguous shards of nearly equal size and report what reading them gives."""
    shards = byte_shards.write_shards(read_table(spark, data_dir, "documents"), work_path(spark, "shards"))
    return byte_shards.shard_report(shards)
