"""Joins of a large fact side with a small dimension side.

The traffic-to-roads join has a key with only a handful of values, so a plain
shuffle join would send each category to one task. The small side is
broadcast when its row count is proven small; otherwise both sides are
salted so that every category spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strataflow.schemas import TRAFFIC_COLUMNS

# Rows a dimension may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Number of salt buckets per join key when the small side is too large to broadcast.
DEFAULT_SALTS = 64


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True if ``df`` has at most ``limit`` rows; reads no more than limit + 1."""
    return df.limit(limit + 1).count() <= limit


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    salts: int = DEFAULT_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join that spreads every key over ``salts`` tasks.

    Each big-side row gets one salt derived from its own values; the small
    side is copied once per salt, so every pair still meets exactly once.
    """
    big_s = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    small_s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = big_s["_salt"] == small_s["_salt"]
    for left, right in on:
        cond = cond & (big_s[left] == small_s[right])
    return big_s.join(small_s, cond, how).drop(big_s["_salt"]).drop(small_s["_salt"])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all task slots if it has fewer partitions.

    A many-to-many join multiplies every input row; when the input is a few
    splits (a small file), that output would otherwise come from a few tasks.
    Large inputs already have more splits than slots and pass unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def dimension_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``big`` to ``small``: broadcast if small is proven small, else salt."""
    big = spread(big)
    if row_count_at_most(small, limit):
        cond = None
        for left, right in on:
            c = big[left] == small[right]
            cond = c if cond is None else cond & c
        return big.join(F.broadcast(small), cond, how)
    return salted_join(big, small, on, salts=salts, how=how)


def join_traffic_roads(
    traffic: DataFrame,
    roads: DataFrame,
    traffic_key: str = "Road_Category_ID",
    road_key: str = "Road_Category_Id",
    road_id: str = "Road_ID",
) -> DataFrame:
    """Inner join on road category; the first 21 traffic columns and Road_ID.

    Many-to-many: every traffic row pairs with every road of its category, and
    NULL keys match nothing.
    """
    keep = TRAFFIC_COLUMNS[:21]
    left = traffic.select(*keep)
    right = roads.select(F.col(road_key).alias("_road_key"), F.col(road_id).cast("int").alias("Road_ID"))
    joined = dimension_join(left, right, [(traffic_key, "_road_key")])
    return joined.select(*[F.col(c) for c in keep], F.col("Road_ID"))


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Conjunction of equalities on same-named keys (NULLs never match)."""
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond
