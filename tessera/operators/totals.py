"""Period totals: per stored timestamp, calendar month and year, and as series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS = ("timestamp", "month", "year")


def totals_by_period(df: DataFrame, value="value", ts="timestamp", grains=GRAINS) -> DataFrame:
    """Sum of `value` per grain and period start, all grains in one aggregation.

    Each row is expanded to one (grain, period_start) per grain, so the three
    groupings share a single shuffle with map-side partial sums.
    """
    starts = {
        "timestamp": F.col(ts),
        "month": F.date_trunc("month", F.col(ts)),
        "year": F.date_trunc("year", F.col(ts)),
    }
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])
    return (df.select(F.col(value).alias("_v"), F.inline(periods))
            .groupBy("grain", "period_start").agg(F.sum("_v").alias("total")))


def totals_series(totals: DataFrame) -> DataFrame:
    """Per grain, totals ordered by period start (nulls kept in place) and their count.

    One array per grain: its length is the number of periods, which grows
    with the time span, not with the data.
    """
    g = totals.groupBy("grain").agg(
        F.array_sort(F.collect_list(F.struct("period_start", "total"))).alias("_s"))
    return g.select(
        "grain",
        F.transform("_s", lambda e: e["total"]).alias("totals"),
        F.size("_s").cast("int").alias("periods"),
    )
