"""Build job metric summaries with one row per table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.joins import union_all


def tally(
    dfs: Mapping[str, DataFrame],
    label_column: str,
    *labelled_dfs: DataFrame,
    **metrics: Column,
) -> DataFrame:
    """Return one row of metrics per DataFrame, even if empty, with its name in ``label_column``.

    All inputs go through a single aggregation, including any ``labelled_dfs``, which already have
    the label column. A placeholder row of nulls is added for each name to keep it in the result,
    so the metrics must be aggregates that ignore nulls.
    """
    spark = next(iter(dfs.values())).sparkSession
    placeholders = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(dfs))).alias(label_column)
    )
    tagged_dfs = [
        df.selectExpr("*", f"'{name}' AS {label_column}", "true AS _tallied")
        for name, df in dfs.items()
    ]
    combined = union_all([*tagged_dfs, *labelled_dfs, placeholders])
    return combined.groupBy(label_column).agg(
        *(m.alias(name) for name, m in metrics.items())
    )


def row_count_metric() -> Column:
    """Return the ``tally`` metric that counts each DataFrame's rows."""
    return F.count("_tallied")


def summary(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from records of names and integers, e.g. observed write metrics."""
    records_json = F.lit(json.dumps(list(records), default=int))
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(records_json, f"array<struct<{schema}>>"))
    )


def count_events(
    events: Mapping[str, Mapping[str, DataFrame]],
    label_column: str,
    **labelled_dfs: DataFrame,
) -> DataFrame:
    """Return one row per name in ``events``, with a row count column for each event type.

    Rows in ``labelled_dfs`` are counted under the name in their own ``label_column``.
    """
    dfs = {
        name: union_all(
            df.selectExpr(f"'{event}' AS _event") for event, df in event_dfs.items()
        )
        for name, event_dfs in events.items()
    }
    labelled_events = [
        df.selectExpr(label_column, f"'{event}' AS _event")
        for event, df in labelled_dfs.items()
    ]
    event_names = [*next(iter(events.values())), *labelled_dfs]
    counts = {event: F.expr(f"count_if(_event = '{event}')") for event in event_names}
    return tally(dfs, label_column, *labelled_events, **counts)
