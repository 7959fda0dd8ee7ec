"""Labelled samples that classifiers are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether an id belongs to the fold kept for evaluation: one in ``folds``, by the checksum of its decimal text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same in every run. Rows without a label, an id or a text are
    left out; if an id has several labels, its largest counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("double").alias("y"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("y").isNotNull() & ~held_out())
    drawn = known.groupBy("doc_id").agg(F.max("y").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")  # at most `rows` short rows
    table = found.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table.column("text").to_pylist(), table.column("y").to_numpy() > 0
