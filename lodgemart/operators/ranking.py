"""Order statistics and row numbering over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.operators.scans import group_sum, ordered_scan, running_sum
from lodgemart.session import shuffle_partitions

NUMBERS_PER_ARRAY = 100_000


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit on
    the map side too, so a large group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def exact_median(rows: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` of a decimal column per group.

    For an even count, this is the mean of the two middle values. Spark's built-in ``median``
    collects all of a group's values in one task's memory. This counts rows per value instead, and
    locates the middle with a cumulative count.
    """
    counts = (
        rows.filter(F.col(value_column).isNotNull()).groupBy(*by, value_column).count()
    )
    cumulative = ordered_scan(
        counts, by, [value_column], upto=running_sum("count"), size=group_sum("count")
    )
    middle_values = cumulative.filter("2 * (upto - count) <= size AND 2 * upto >= size")
    return middle_values.groupBy(*by).agg(F.avg(value_column).alias("median"))


def explode_sequence(rows: DataFrame, limit: str, output_column: str) -> DataFrame:
    """Repeat each row with ``output_column`` running from 1 to its ``limit``, which must be >= 1.

    Long sequences are first split into chunks, which are repartitioned across the cluster.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    chunk_starts = F.expr(f"explode(sequence(1L, {limit}, {NUMBERS_PER_ARRAY}))")
    chunks = rows.withColumn("_start", chunk_starts).repartition(
        num_partitions, *rows.columns, "_start"
    )
    numbers = F.expr(
        f"explode(sequence(_start, least({limit}, _start + {NUMBERS_PER_ARRAY - 1})))"
    )
    return chunks.withColumn(output_column, numbers).drop("_start")
