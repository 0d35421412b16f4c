"""Dense positions and exact order statistics inside groups of any size.

A window ``row_number()`` puts a whole group into one task; one shared playlist
holding a tenth of all items would then be sorted by a single core.  Here the
rows are range-partitioned by (group, order) - a hot group is split across
many partitions by its order key - and each row's position is its index within
its partition plus the row count of the same group in earlier partitions.  The
sorted rows are checkpointed so the ids are stable if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.session import cut_lineage

_LOCAL_BITS = 33


def with_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """Add ``name``: 0, 1, ... within each group following ``order`` (a total order)."""
    group_cols = list(group_cols)
    cols = df.columns
    ordered = cut_lineage(df.orderBy(*[F.col(c).asc() for c in group_cols], *order)
                          .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = (ordered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    stats = ordered.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(stats.select(*group_cols, "_pid", "_offset", "_first"),
                          [*group_cols, "_pid"])
    return joined.select(*cols, (F.col("_offset") + F.col("_local") - F.col("_first"))
                         .cast("int").alias(name))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group: n, min, max and each quantile in ``probs`` (name -> p) of the non-null
    ``value``, by linear interpolation between order statistics (position (n - 1) p).

    Equal values are counted before anything is moved, so a value that most rows share is
    one row from then on.  The different values are sorted over all tasks, and running
    counts tell which of them stands at a wanted position.
    """
    group_cols = list(group_cols)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*group_cols, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    ordered = cut_lineage(counts.orderBy(*group_cols, "_v")
                          .withColumn("_pid", F.spark_partition_id()))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*group_cols, "_pid").agg(F.sum("_c").alias("_part")).select(
        *group_cols, "_pid", F.sum("_part").over(group).alias("n"),
        F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_pid").orderBy("_v")
    # A value stands at the positions from _first up to, but not including, _next.
    ranked = (ordered.withColumn("_upto", F.sum("_c").over(within))
              .join(parts, [*group_cols, "_pid"])
              .withColumn("_next", F.col("_offset") + F.col("_upto"))
              .withColumn("_first", F.col("_next") - F.col("_c")))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_first") <= position) & (position < F.col("_next")),
                            F.col("_v")))

    picks, quantiles = [], []
    for label, p in probs.items():
        place = (F.col("n") - 1) * F.lit(p)
        picks += [value_at(F.floor(place)).alias(f"_lo_{label}"),
                  value_at(F.ceil(place)).alias(f"_hi_{label}")]
        low, high = F.col(f"_lo_{label}"), F.col(f"_hi_{label}")
        quantiles.append((low + (place - F.floor(place)) * (high - low)).alias(label))
    return ranked.groupBy(*group_cols, "n").agg(
        F.min("_v").alias("min"), F.max("_v").alias("max"), *picks).select(
        *group_cols, "n", "min", *quantiles, "max")
