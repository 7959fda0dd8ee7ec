"""Groups of linked things, found in passes over shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.corpus import stored


def linked(links: DataFrame) -> DataFrame:
    """For each linked ``code`` a ``root`` that all codes reachable from it share.

    ``links`` holds pairs ``a``, ``b`` of 64-bit codes. Each pass moves every code to its smallest neighbour and keeps the
    links between what is still apart. Codes are hashes, so chains shorten by a fraction with each pass. Without links the
    result is empty.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    found = None
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("code"), F.least("a", "b").alias("up")))
        if found is None:
            found = up.withColumnRenamed("up", "root")
        else:
            step = up.withColumnRenamed("code", "root")
            found = found.join(step, "root", "left").select("code", F.coalesce("up", "root").alias("root"))
        found = stored(found)
        moved = links.join(up.toDF("a", "up_a"), "a").join(up.toDF("b", "up_b"), "b")
        links = stored(moved.select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).where("a <> b").distinct())
    return found
