"""From raw documents to token ids, in five stages that each read what the one before wrote.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/tokens")

Every stage is a function of (spark, docs, data_dir).  ``docs`` has doc_id and text, and
``lang`` for the quality rules; all columns are carried along.  Rows without a doc_id can't
be told apart and leave with the first stage; of rows that repeat a doc_id, one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.llm.byte_pairs import decoded_bytes, encode_documents
from taxkin.llm.decontamination import find_benchmark_passages
from taxkin.llm.near_duplicates import near_duplicate_components
from taxkin.llm.quality import quality_verdicts
from taxkin.llm.queries import rank_file
from taxkin.llm.repeated_passages import remove_repeated_passages
from taxkin.session import checkpoint_root
from taxkin.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_verdicts(docs, read_table(spark, data_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates (five-word shingles, similarity 0.8), the document with the smallest id."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those left without a word go."""
    cut = remove_repeated_passages(docs, whole_characters=True)
    changed = cut.select("doc_id", F.col("kept_text").cast("string").alias("text"))
    columns = {c: F.col(f"`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    rest = docs.drop("text").join(changed, "doc_id")
    return rest.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*columns.values())


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the size of the text they decode to."""
    ranks = rank_file()
    return encode_documents(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.octet_length(decoded_bytes(ranks)("token_ids")).cast("long").alias("n_bytes"), "token_ids",
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("encoding", encode_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
