"""Engagement metrics: zero-filled counts, totals and rounded averages.

Totals and averages are plain aggregates (partial on the map side, final after
one small shuffle, or none for a global aggregate), so they never gather rows
in one place.  Averages are rounded to one decimal with ties to even, as
``rint(mean * 10) / 10``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import numbers as N

TOTALS = ("total_posts", "total_likes", "total_comments", "total_reposts")
AVERAGES = ("avg_likes", "avg_comments", "avg_engagement")


def with_engagement(posts: DataFrame, count_reposts: bool = False) -> DataFrame:
    """likes, comments and reposts with NULL as 0 (reposts 0 unless counted), plus their sum as engagement."""
    reposts = N.zero_filled(F.col("reposts")) if count_reposts else F.lit(0).cast("bigint")
    return (
        posts.withColumn("likes", N.zero_filled(F.col("likes")))
        .withColumn("comments", N.zero_filled(F.col("comments")))
        .withColumn("reposts", reposts)
        .withColumn("engagement", F.col("likes") + F.col("comments") + F.col("reposts"))
    )


def rounded_mean(c: str) -> Column:
    """Mean in double precision, rounded to one decimal, ties to even; NULL over no rows."""
    return F.rint(F.avg(F.col(c).cast("double")) * 10) / 10


def total_exprs() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_posts"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        F.coalesce(F.sum("reposts"), F.lit(0)).cast("bigint").alias("total_reposts"),
    ]


def average_exprs() -> list[Column]:
    return [
        rounded_mean("likes").alias("avg_likes"),
        rounded_mean("comments").alias("avg_comments"),
        rounded_mean("engagement").alias("avg_engagement"),
    ]


def engagement_totals(posts: DataFrame) -> DataFrame:
    """One row: post count and sums of zero-filled likes, comments and reposts (zeros when empty)."""
    return posts.agg(*total_exprs())


def engagement_averages(posts: DataFrame) -> DataFrame:
    """One row: rounded means of likes, comments and engagement (NULL when empty)."""
    return posts.agg(*average_exprs())


def kpis(posts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The seven KPIs, globally or per group; input rows already carry zero-filled counts and engagement."""
    exprs = total_exprs() + average_exprs()
    return posts.groupBy(*by).agg(*exprs) if by else posts.agg(*exprs)


def fill_missing_kpis(df: DataFrame) -> DataFrame:
    """After an outer join from the full key list: zero totals and NULL averages where no posts joined."""
    for c in TOTALS:
        if c in df.columns:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return df
