"""Skew-resistant window and ordering operations for groups of any size.

A window function processes a whole group in one task, and a single shared account can make up a third of
a log. This module range-partitions large groups into consecutive *slices* at sampled sort keys. Windows run
per slice, and a one-row summary of each slice passes state to later slices. Results do not depend on the
slice boundaries; sampling only balances the slice sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    struct,
    zeroifnull,
)

from winnowry.functions.core import ColumnOrName
from winnowry.workspace import checkpoint, get_shuffle_task_count

MIN_SLICE_ROWS_SETTING = "spark.winnowry.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
# Running totals pass only a sum between slices, so much smaller slices are worthwhile.
_MIN_SLICE_ROWS_FOR_TOTALS = 1_000

# Limits the size of the sample, the boundaries and the slice summaries, so the last two are safe to broadcast.
MAX_SLICES = 65_536
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SlicedGroups:
    """Grouped rows with a ``slice`` ID that increases in sort order. Each slice is in one of ``n_tasks`` partitions.

    ``cut_rows`` holds the rows of the groups that were split, or None if no group was split. ``longest`` is an
    approximate upper bound on the row count of any group.
    """

    rows: DataFrame
    cut_rows: DataFrame | None
    keys: list[str]
    order: list[str]
    n_tasks: int
    longest: int

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice").orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """Window over each group's slice summaries, ordered by slice."""
        return Window.partitionBy(*self.keys).orderBy("slice")

    def attach(
        self, df: DataFrame, summaries_df: DataFrame, *summary_cols: ColumnOrName
    ) -> DataFrame:
        """Join ``summary_cols`` from each slice's summary onto its rows. They are null for unsplit groups."""
        join_keys = [*self.keys, "slice"]
        return df.join(
            broadcast(summaries_df.select(*join_keys, *summary_cols)), join_keys, "left"
        )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def slice_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    default_min_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> SlicedGroups:
    """Split groups that are too large for one task into slices. With no ``keys``, all rows form one group.

    ``df`` is scanned several times, so materialize it first.
    """
    spark, keys, order, n_rows = df.sparkSession, list(keys), list(order), df.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(default_min_rows)))
    rows_per_slice = max(
        min_rows,
        math.ceil(
            n_rows / min(MAX_SLICES, _SLICES_PER_TASK * get_shuffle_task_count(spark))
        ),
    )
    # Set the partition count explicitly: AQE uses compressed sizes and would coalesce slices of duplicate rows.
    n_tasks = min(get_shuffle_task_count(spark), 2 + 2 * n_rows // min_rows)

    boundaries_df = (
        _sample_slice_boundaries(df, keys, order, rows_per_slice)
        if n_rows > rows_per_slice
        else None
    )
    max_boundaries = (
        None
        if boundaries_df is None
        else boundaries_df.agg(F.max(size("cuts"))).first()[0]
    )
    partition_cols = keys or [lit(0)]
    if not max_boundaries:
        unsplit_df = df.repartition(n_tasks, *partition_cols).withColumn(
            "slice", lit(0)
        )
        return SlicedGroups(
            unsplit_df,
            None,
            keys,
            order,
            n_tasks,
            longest=min(n_rows, 2 * rows_per_slice),
        )

    def assign_slices(join_type: str) -> DataFrame:
        """Assign each row to a slice, using binary search to count the boundaries at or before it."""
        sliced_df = (
            df.join(broadcast(boundaries_df), keys, join_type)
            if keys
            else df.withColumn("cuts", boundaries_df.scalar())
        )
        sliced_df = sliced_df.withColumn("slice", lit(0))
        for bit in reversed(range(max_boundaries.bit_length())):
            reached_boundary_sql = (
                f"get(cuts, slice + {2**bit - 1}) <= struct({', '.join(order)})"
            )
            sliced_df = sliced_df.withColumn(
                "slice", expr(f"slice + IF({reached_boundary_sql}, {2**bit}, 0)")
            )
        # Distribute a group's slices round-robin from an offset based on its key. Hashing each slice would cause collisions.
        partition_offset = pmod(F.hash(*partition_cols), n_tasks)
        assigned_df = sliced_df.select(
            *df.columns, (col("slice") + partition_offset).alias("slice")
        )
        return assigned_df.repartitionById(n_tasks, "slice")

    return SlicedGroups(
        assign_slices("left"),
        assign_slices("inner"),
        keys,
        order,
        n_tasks,
        longest=n_rows,
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: list[str], order: list[str], rows_per_slice: int
) -> DataFrame:
    """Return the ascending sort keys at which slices start, for groups larger than about ``rows_per_slice``."""
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.select(*keys, struct(*order).alias("cut")).sample(
        step / rows_per_slice, seed=1
    )
    ranked_df = sample_df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy("cut"))
    )
    boundaries_df = ranked_df.filter(f"rank > 1 AND (rank - 1) % {step} = 0")
    return checkpoint(
        boundaries_df.groupBy(*keys).agg(expr("sort_array(collect_list(cut)) AS cuts"))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``. Materialize ``df`` first."""
    groups = slice_skewed_groups(df, keys, order)
    numbered_df = groups.rows.withColumn(
        output_col, row_number().over(groups.within_slice).cast("long")
    )
    if groups.cut_rows is not None:
        slice_sizes_df = groups.cut_rows.groupBy(*keys, "slice").agg(
            count("*").alias("size")
        )
        row_offset = F.sum("size").over(cumulative_frame(groups.across_slices)) - col(
            "size"
        )
        numbered_df = groups.attach(
            numbered_df, slice_sizes_df, row_offset.alias("rows_before")
        )
        numbered_df = numbered_df.withColumn(
            output_col, col(output_col) + zeroifnull("rows_before")
        )
    return numbered_df.select(*df.columns, output_col)


def with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sum_cols: str
) -> DataFrame:
    """Add sums over each group's preceding rows. ``sum_cols`` maps output column names to input columns.

    With no ``keys``, all rows form one group, which is range-partitioned and sorted. Materialize ``df`` first.
    """
    groups = slice_skewed_groups(df, keys, order, _MIN_SLICE_ROWS_FOR_TOTALS)
    prefix_sums = {
        name: F.sum(column).over(cumulative_frame(groups.within_slice)) - col(column)
        for name, column in sum_cols.items()
    }
    summed_df = groups.rows.withColumns(prefix_sums)
    if groups.cut_rows is not None:
        by_slice = groups.cut_rows.groupBy(*groups.keys, "slice")
        slice_totals_df = by_slice.agg(
            *(F.sum(column).alias(name) for name, column in sum_cols.items())
        )
        offsets = (
            (
                F.sum(name).over(cumulative_frame(groups.across_slices)) - col(name)
            ).alias(f"_{name}")
            for name in prefix_sums
        )
        summed_df = groups.attach(summed_df, slice_totals_df, *offsets)
        summed_df = summed_df.withColumns(
            {name: col(name) + zeroifnull(f"_{name}") for name in prefix_sums}
        )
    return summed_df.select(*df.columns, *sum_cols)


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the group's preceding row, like ``lag``. Materialize ``df`` first."""
    groups = slice_skewed_groups(df, keys, order)
    value_struct = struct(*columns)
    lagged_df = groups.rows.withColumn(
        "previous", lag(value_struct).over(groups.within_slice)
    )
    if groups.cut_rows is not None:
        last_values_df = groups.cut_rows.groupBy(*keys, "slice").agg(
            max_by(value_struct, struct(*order)).alias("last")
        )
        lagged_df = groups.attach(
            lagged_df,
            last_values_df,
            lag("last").over(groups.across_slices).alias("before_slice"),
        )
        lagged_df = lagged_df.withColumn(
            "previous", coalesce("previous", "before_slice")
        )
    return lagged_df.select(*df.columns, "previous")


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each group's last row by ``order``, plus any ``aggregates``. Partially aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest_row, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return aggregated_df.select(*keys, "latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked from 1. Spark keeps ``n`` per group and task before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n)


def preview(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, regardless of how the data is partitioned or stored."""
    return df.orderBy(*order).limit(n)
