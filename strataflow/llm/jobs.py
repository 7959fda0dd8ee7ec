"""Ready-made jobs over a folder of corpus tables (``documents``, ``benchmark``, ``labels`` as Parquet)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm.corpus import shared_dir
from strataflow.llm.decontamination import remove_benchmark_passages
from strataflow.llm.imatch import edit_stability, fit_lexicon
from strataflow.llm.labels import held_out
from strataflow.llm.minhash_dedup import near_duplicate_sets
from strataflow.llm.packing import pack_documents, token_counts
from strataflow.llm.phrases import collocations
from strataflow.llm.quality import fit_quality, score_quality
from strataflow.llm.secrets import KINDS, find_secrets, fit_formats
from strataflow.llm.simhash_dedup import near_duplicate_groups
from strataflow.llm.substring_dedup import remove_repeated_passages
from strataflow.llm.suffix_dedup import remove_repeated_bytes
from strataflow.llm.tokens import read_documents, write_sequences
from strataflow.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words a passage of 20 words seen earlier covers, and a digest of the words that stay."""
    found = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in windows of ten benchmark words, and a digest of the items they come from."""
    found = remove_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    named = found.withColumn("names", F.array_join("items", ","))
    return named.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256("names").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint of four-word shingles and the group linked by at most four differing bits."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token sequences; per document, where it lies and a checksum, read from the files."""
    return read_documents(write_sequences(_table(spark, folder, "documents"), shared_dir(spark)))


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= least).cast("int")})


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a classifier fitted on the labelled rows outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    scores = score_quality(docs, fit_quality(docs, _table(spark, folder, "labels")))
    return _predicted(scores, 0.3).select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and how many sentences offend, fitted on labelled rows outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels")))
    counted = _predicted(scores, 0.5).withColumn("n_offending", F.size("sentences"))
    return counted.select("doc_id", "held_out", "score", "predicted", "n_offending")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:first:last``, joined by commas, by start and then by kind."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["first"], F.array_position(kinds, s["kind"]), s["last"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials of known patterns by kind, and the places of these and of learned formats."""
    docs = _table(spark, folder, "documents")
    found = find_secrets(docs, fit_formats(docs))
    counts = [_count_kind("known", kind).alias(f"n_{kind}") for kind in KINDS]
    listed = found.withColumn("base", _listed(F.col("known")))
    spans = _listed(F.concat("known", "learned")).alias("spans")
    return listed.select("doc_id", *counts, _sha256("base").alias("base_sha256"), spans)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 512 to 4096 tokens."""
    return pack_documents(token_counts(_table(spark, folder, "documents")))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are."""
    docs = _table(spark, folder, "documents")
    return edit_stability(docs, fit_lexicon(docs), share=4)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in strings of 50 that an earlier document holds, and a digest of what stays."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"), length=50)
    counts = ["doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans")]
    return found.select(*counts, _sha256("kept").alias("kept_sha256"))


def near_duplicate_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group linked by three-word shingle sets that are at least 85% alike, and whether it names it."""
    return near_duplicate_sets(_table(spark, folder, "documents"), shingle=3, percent=85)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language, among those that occur 100 times."""
    return collocations(_table(spark, folder, "documents"), least=100, longest=5, top=2000)
