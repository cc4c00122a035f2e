"""Running totals and row numbers that scale to groups of any size.

A standard window processes each group in a single task. These operators first range-partition the rows into slices
of similar size, so a large group spans many slices. Each slice is summed independently and then offset by the total
of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    zeroifnull,
)

from threadmill.operators.joins import union_by_name
from threadmill.workspace import checkpoint


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """For each slice of a multi-slice group, sum the group's weights in the preceding slices and in all other slices."""
    # Without group columns this window has one row per slice; the constant key avoids Spark's no-partition warning.
    group_window = Window.partitionBy(*group_cols or [col("_slice") * 0])
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *group_cols,
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in weights
            ),
            *(
                (F.sum(name).over(group_window) - col(name)).alias(f"_other_{name}")
                for name in weights
            ),
        )
        .filter(col("_slices") > 1)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    **weights: Column,
) -> DataFrame:
    """Add an inclusive running total (``name``) and a group total (``name_total``) for each weight.

    Group columns must not be null, and null weights count as 0. Rows that tie on ``order_cols`` stay in one slice, so
    pre-aggregate them or add a tie-breaker column. The last stage of ``df`` runs twice, once to sample the range
    boundaries; checkpoint it first if it is expensive.
    """
    weights = {name: zeroifnull(weight) for name, weight in weights.items()}
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same slices.
    sliced = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    num_slices = max(sliced.rdd.getNumPartitions(), 1)

    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals, global_totals = {}, {}
    for name, weight in weights.items():
        for total_col, frame, offset_col in (
            (name, running_frame, f"_earlier_{name}"),
            (f"{name}_total", full_frame, f"_other_{name}"),
        ):
            local_totals[total_col] = F.sum(weight).over(frame)
            global_totals[total_col] = col(total_col) + zeroifnull(offset_col)
    totals = sliced.repartitionById(num_slices, "_slice").withColumns(local_totals)
    if num_slices > 1:
        # Only a slice's first and last groups can cross its boundaries, so at most two rows per slice are broadcast.
        slice_offsets = broadcast(_compute_slice_offsets(sliced, group_cols, weights))
        totals = totals.join(
            slice_offsets, [*group_cols, "_slice"], "left"
        ).withColumns(global_totals)
    return totals.select(*df.columns, *local_totals)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, group_cols, order_cols, **{output_col: lit(1)}).drop(
        f"{output_col}_total"
    )


def with_as_of_totals(
    df: DataFrame, group_cols: Sequence[str], **events: DataFrame
) -> DataFrame:
    """Add one as-of sum per event table: the total ``weight`` of strictly earlier events in each row's group.

    All inputs must have the group columns and ``time``. Events with a null group key or time are ignored. The cost is
    linear, because rows and events are unioned into one timeline instead of being joined.
    """
    weighted_events = (
        event_df.select(*group_cols, "time", col("weight").alias(name)).dropna()
        for name, event_df in events.items()
    )
    event_totals = (
        union_by_name(*weighted_events)
        .groupBy(*group_cols, "time")
        .agg(*(F.sum(name).alias(f"_weight_{name}") for name in events))
    )
    timeline = union_by_name(
        df.withColumn("_is_event", lit(False)),
        event_totals.withColumn("_is_event", lit(True)),
    )
    tie_breakers = [
        column for column in df.columns if column not in (*group_cols, "time")
    ]
    weights = {name: col(f"_weight_{name}") for name in events}
    totals = with_running_totals(
        timeline, group_cols, ["time", "_is_event", *tie_breakers], **weights
    )
    return totals.filter(~col("_is_event")).select(*df.columns, *events)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
