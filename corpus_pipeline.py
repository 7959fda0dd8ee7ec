"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other corpus tables, and works on all documents that
the stage before it kept. All stages but the last return the columns they were given. Between stages the documents are
written to shared storage, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm.corpus import id_and_text, stored
from strataflow.llm.decontamination import remove_benchmark_passages
from strataflow.llm.packing import pack_documents, token_counts
from strataflow.llm.quality import fit_quality, score_quality
from strataflow.llm.secrets import find_secrets, fit_formats
from strataflow.llm.simhash_dedup import near_duplicate_groups

#: Documents below this quality go.
LEAST_QUALITY = 0.3


def _rows(found: DataFrame, docs: DataFrame, text: str, changed: Column) -> DataFrame:
    """The input rows with ``text`` as their text, and with the character counts of those that changed."""
    new = {"text": F.col(text).cast(docs.schema["text"].dataType)}
    if "n_chars" in docs.columns:
        count = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, count).otherwise(F.col("row.n_chars"))
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    good = score_quality(docs, model, keep_rows=True).where(F.col("score") >= LEAST_QUALITY)
    return _rows(good, docs, "text", F.lit(False))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Each row is judged by itself, so different texts that share an id are different documents. Documents without an id
    go if their group has one with an id; among themselves only those with equal fingerprints count as copies. Null and
    empty texts are copies of each other.
    """
    rows = id_and_text(docs, keep_rows=True).withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(rows.drop("row"), shingle=4, max_bits=4, keep_rows=True)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("fingerprint")).alias("unnamed")
    first = groups.where("doc_id <=> component_id").groupBy("doc_id", unnamed).agg(F.min("row.key").alias("key"))
    kept = rows.repartition("key").join(first.select("key"), "key", "left_semi").dropDuplicates(["key", "doc_id", "text"])
    return _rows(kept, docs, "text", F.lit(False))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = remove_benchmark_passages(docs, items, keep_rows=True)
    return _rows(found.where("n_hit = 0 or clean_text is not null"), docs, "clean_text", F.col("n_hit") > 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    found = find_secrets(docs, fit_formats(docs), keep_rows=True)
    return _rows(found, docs, "clean_text", F.size("known") + F.size("learned") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(token_counts(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
