"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.llm.byte_pairs import decoded_bytes, encode_documents, packed_ids, read_rank_file
from taxkin.llm.centroids import cluster_vectors
from taxkin.llm.decontamination import find_benchmark_passages
from taxkin.llm.licences import scan_licences
from taxkin.llm.near_duplicates import near_duplicate_components
from taxkin.llm.piece_counts import count_pieces
from taxkin.llm.quality import quality_verdicts
from taxkin.llm.repeated_passages import remove_repeated_passages
from taxkin.llm.suffix_tree_model import score_documents
from taxkin.llm.toxicity import score_toxicity
from taxkin.llm.vectors import all_finite, whole_numbers
from taxkin.llm.web_archives import capture_index, write_archives
from taxkin.llm.whitening import whiten_vectors
from taxkin.session import checkpoint_root
from taxkin.sources.tables import read_table


def rank_file() -> bytes:
    """The English byte-level vocabulary of the tokenizer folder named by TOKENIZER_DIR."""
    return read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, labels joined by commas."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "notices",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    ranks = rank_file()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(ranks)("token_ids"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity 0.85."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy longest-match token count of every document, for budgeting a training mix."""
    return count_pieces(read_table(spark, data_dir, "documents"), rank_file())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; cutoffs certified on the labels table."""
    verdicts = quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "n_capitals", "n_lines", "failed_rules")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and merge their capture index.

    Pages carry no capture time; their ids grow with it and stand for it, as seconds.
    """
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), F.timestamp_seconds("page_id"), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "key_range", "position", "intact",
    )


def _remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), _remainder(4) != 2
    )
    return scored.select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "neighbours",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one seventh of them is held out from training."""
    held_out = _remainder(7) == 2
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their places."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without any 200-byte string that occurs twice."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"), keep_first=False)
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_text")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"), "removed",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding around 40 centroids, exact in whole numbers."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings").where(all_finite("embedding"))
    white = whiten_vectors(embeddings.select("vec_id", whole_numbers("embedding", 64, 1_000_000).alias("x")))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
