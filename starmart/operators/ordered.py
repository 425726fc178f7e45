"""Window functions that scale to groups of any size.

A Spark window sorts each group in a single task. That fails for skewed keys, such as the shared
account with a third of all views, and for global rankings. :class:`OrderedRows` instead
range-partitions the table into even slices, regardless of group boundaries, and evaluates the
window within each slice. Only the first and last group of a slice can extend into an adjacent
slice, so at most two rows of state per slice are carried across the boundaries::

    OrderedRows.of(views, ["user_id"], ["event_timestamp", "view_id"]).with_columns(
        view_no=row_number(), came_from=sliced_lag("article_id")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.operators.dedup import has_key
from starmart.operators.joins import content_hash
from starmart.operators.stacking import union_by_name
from starmart.session import get_shuffle_partitions
from starmart.storage.scratch import materialize

SLICE, POSITION = "_slice", "_position"
EDGE_SLICE = "_edge_slice"
EDGE_GROUP = "_edge_group"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three phases, so that a group can span multiple slices.

    ``summarize`` computes a group's partial aggregate in one slice. ``carry`` combines the partial
    aggregates, in slice order, into the state each slice needs from the others. ``finish``
    evaluates the function within a slice using that carried state.
    """

    value: Column
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec, Column], Column]


def sliced_lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Build a ``lag``: the previous row's value, or null for a group's first row."""
    return _build_offset_function(value, lag, max_by)


def sliced_lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Build a ``lead``: the next row's value, or null for a group's last row."""
    return _build_offset_function(value, lead, min_by)


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Build a cumulative sum up to and including the current row, treating null as 0."""
    return SlicedWindowFunction(
        coalesce(as_column(value), lit(0)),
        summarize=F.sum,
        carry=lambda sums, window: F.sum(sums).over(_frame_before_current(window)),
        finish=lambda value, window, carried: (
            F.sum(value).over(_frame_through_current(window))
            + coalesce(carried, lit(0))
        ),
    )


def row_number() -> SlicedWindowFunction:
    """Build a 1-based ``bigint`` row number within each group."""
    return running_sum(lit(1))


def forward_fill(value: ColumnOrName) -> SlicedWindowFunction:
    """Build a forward fill: the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        as_column(value),
        summarize=lambda value: max_by(value, when(value.isNotNull(), col(POSITION))),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _frame_before_current(window)
        ),
        finish=lambda value, window, carried: coalesce(
            last(value, ignorenulls=True).over(_frame_through_current(window)), carried
        ),
    )


@dataclass(frozen=True)
class OrderedRows:
    """A range-partitioned DataFrame with a fixed row order within each group."""

    sliced: DataFrame
    keys: tuple[str, ...]
    edge_groups: DataFrame | None
    task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedRows:
        """Sort the rows within each key, or globally if there are no keys.

        Tied rows are never split across slices, so end ``order_by`` with a tiebreaker.
        Slices are materialized to scratch storage to keep their boundaries stable on task retries.
        """
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        position_cols = {
            SLICE: spark_partition_id(),
            POSITION: monotonically_increasing_id(),
        }
        sliced_df = materialize(sorted_df.withColumns(position_cols))
        if len(sliced_df.inputFiles()) <= 1:
            return cls(sliced_df, tuple(keys), edge_groups=None)

        group = _group_key(keys)
        edge_keys = array_distinct(
            array(min_by(group, POSITION), max_by(group, POSITION))
        )
        edges_df = sliced_df.groupBy(col(SLICE).alias(EDGE_SLICE)).agg(
            edge_keys.alias("ends")
        )
        edge_groups = edges_df.select(EDGE_SLICE, explode("ends").alias(EDGE_GROUP))
        return cls(sliced_df, tuple(keys), edge_groups)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, without the internal slice and position columns."""
        return self.sliced.drop(SLICE, POSITION)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: SlicedWindowFunction) -> OrderedRows:
        """Add one column per window function in a single pass."""
        df = self.sliced
        if not self.task_per_slice:
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), SLICE)
        if self.edge_groups is None:
            df = df.withColumns({f"_carried_{name}": lit(None) for name in functions})
        else:
            df = df.join(broadcast(self._carried(functions)), self._at_edge(), "left")

        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy(POSITION)
        new_cols = [
            function.finish(
                function.value, slice_window, col(f"_carried_{name}")
            ).alias(name)
            for name, function in functions.items()
        ]
        return replace(
            self, sliced=df.select(*self.sliced.columns, *new_cols), task_per_slice=True
        )

    def _carried(self, functions: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the state that each slice's boundary groups need from the other slices."""
        partials_df = (
            self.sliced.join(broadcast(self.edge_groups), self._at_edge())
            .groupBy(EDGE_SLICE, EDGE_GROUP)
            .agg(
                *(
                    func.summarize(func.value).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(EDGE_GROUP).orderBy(EDGE_SLICE)
        carried_cols = [
            function.carry(col(name), cross_slice_window).alias(f"_carried_{name}")
            for name, function in functions.items()
        ]
        return partials_df.select(EDGE_SLICE, EDGE_GROUP, *carried_cols)

    def _at_edge(self) -> Column:
        return (col(SLICE) == col(EDGE_SLICE)) & (
            _group_key(self.keys) == col(EDGE_GROUP)
        )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``versions`` must be unique by key and time. Both tables are sorted into one timeline and the
    version is forward-filled, so an event is never paired with more than one version.
    """
    attributes = [name for name in versions.columns if name != key]
    is_joinable = has_key([key, event_time])
    changes_df = versions.where(has_key([key, version_time])).select(
        key, col(version_time).alias(event_time), struct(*attributes).alias("_change")
    )
    timeline_df = union_by_name([events.where(is_joinable), changes_df]).withColumn(
        "_event", isnull("_change")
    )
    ordered = OrderedRows.of(
        timeline_df, [key], [event_time, "_event", content_hash(events)]
    )
    filled_df = ordered.with_columns(_version=forward_fill("_change")).rows.where(
        "_event"
    )
    return union_by_name(
        [filled_df.select(*events.columns, "_version.*"), events.where(~is_joinable)]
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col``.

    No slicing is needed: Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).where(col(rank_col) <= k)


def _build_offset_function(
    value: ColumnOrName,
    shift: Callable[[Column], Column],
    edge_agg: Callable[[Column, str], Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from no adjacent row in this slice.
    return SlicedWindowFunction(
        struct(as_column(value).alias("boxed")),
        summarize=lambda boxed: edge_agg(boxed, POSITION),
        carry=lambda edge_values, window: shift(edge_values).over(window),
        finish=lambda boxed, window, carried: coalesce(
            shift(boxed).over(window), carried
        )["boxed"],
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Return the keys as a struct for null-safe comparison, or a constant if there are none."""
    return struct(*keys) if keys else lit(0)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
