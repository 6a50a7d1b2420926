"""Lag, lead and running aggregates over ordered groups too large for one task.

A window partitioned by symbol sends all rows of a hot symbol to one task, and fixed time buckets
are similarly skewed by bursts. An :class:`Ordering` instead range-partitions the whole sort order
into slices of about equal size, regardless of skew. Windows run within a slice, and a small
carry table gives each slice the aggregates of the slices before and after it. Lag and lead need no
carry table: every boundary falls on a row, which is included in both adjacent slices.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftleft,
    sort_array,
    struct,
    when,
)

from quotegauge.functions.numbers import as_column
from quotegauge.operators.computed import with_computed_columns
from quotegauge.operators.lookup import can_broadcast
from quotegauge.session import MIN_SLICE_ROWS, truncate_lineage, get_shuffle_partitions

_SLICE_COL = "_slice"
_MAX_SLICES = 32_768
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_ROW_NUMBER_BITS = 32
_INSIDE, _CLOSES, _OPENS = range(3)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the non-null values strictly before or strictly after the current row."""

    value: Column
    looks_ahead: bool
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))


def previous(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(as_column(value), False, _last_non_null, coalesce)


def following(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(as_column(value), True, _last_non_null, coalesce)


def greatest_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum of the values before the current row."""
    return RunningAggregate(as_column(value), False, F.max, greatest)


def total_before(value: Column | str) -> RunningAggregate:
    """Build a running sum of the values before the current row, defaulting to zero."""
    return RunningAggregate(as_column(value), False, F.sum, _null_safe_add)


def total_after(value: Column | str) -> RunningAggregate:
    """Build a running sum of the values after the current row, defaulting to zero."""
    return RunningAggregate(as_column(value), True, F.sum, _null_safe_add)


def _build_exclusive_window(
    agg: RunningAggregate, partition_by: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    sort_columns = [desc(name) if agg.looks_ahead else asc(name) for name in order]
    window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries: ``ends`` holds sorted upper bounds, binary-searched in ``depth`` steps."""

    position: Column
    ends: Column
    depth: int

    @classmethod
    def place(cls, sort_keys_df: DataFrame, n_rows: int) -> "_Cuts | None":
        """Return boundaries that split up to ``n_rows`` rows evenly, or None if one slice suffices.

        Boundaries come from a bounded random sample. They affect only load balancing, never the
        results. They are materialized so that every attempt of a task assigns a row to the
        same slice.
        """
        spark = sort_keys_df.sparkSession
        max_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
        n_slices = min(n_rows // MIN_SLICE_ROWS.of(spark), max_slices)
        if n_slices < 2:
            return None
        stride = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
        sort_key = struct(*sort_keys_df.columns)
        sample_df = sort_keys_df.sample(stride * n_slices / n_rows, seed=0)
        sorted_sample = sort_array(collect_set(sort_key))
        candidate_bounds = F.filter(
            sorted_sample, lambda _, index: index % stride == stride - 1
        )
        depth = (n_slices - 1).bit_length()
        upper_bounds = truncate_lineage(
            sample_df.agg(F.slice(candidate_bounds, 1, 2**depth - 1))
        )
        return cls(sort_key, upper_bounds.scalar(), depth)

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice by bitwise binary search, unrolled to stay within codegen."""
        slice_id = col("_passed")
        df = df.withColumns({"_position": self.position, "_passed": lit(0)})
        for step in (2**bit for bit in reversed(range(self.depth))):
            exceeds_bound = get(self.ends, slice_id.bitwiseOR(step - 1)) < col(
                "_position"
            )
            df = df.withColumn(
                "_passed", slice_id.bitwiseOR(when(exceeds_bound, step).otherwise(0))
            )
        return with_computed_columns(df, {_SLICE_COL: slice_id}).drop(
            "_position", "_passed"
        )

    def overlap(self, df: DataFrame) -> DataFrame:
        """Assign slices and copy each boundary row to the next slice with a different ``_role``."""
        is_boundary = get(self.ends, _SLICE_COL) == self.position
        roles = when(is_boundary, lit([_CLOSES, _OPENS])).otherwise(lit([_INSIDE]))
        exploded = self.assign(df).withColumn("_role", explode(roles))
        return exploded.withColumn(
            _SLICE_COL, col(_SLICE_COL) + (col("_role") == _OPENS).cast("int")
        )


@dataclass(frozen=True)
class Ordering:
    """Rows grouped by ``keys`` and sorted by ``by``, which must be unique within a group."""

    rows: DataFrame
    keys: tuple[str, ...]
    by: tuple[str, ...]
    cuts: _Cuts | None
    is_divided: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        at_most: int | None = None,
    ) -> "Ordering":
        """Sample ``df`` for slice boundaries, counting its rows first unless ``at_most`` is given.

        :meth:`annotate` also accepts any filtered or deduplicated version of ``df``, so when using
        it, build the ordering from the version that is cheapest to scan.
        """
        n_rows = df.count() if at_most is None else at_most
        return cls(
            df, tuple(keys), tuple(by), _Cuts.place(df.select(*keys, *by), n_rows)
        )

    def within(self, key: str) -> "Ordering":
        """Subdivide each group by an additional low-cardinality key, without another shuffle."""
        return replace(self, keys=(*self.keys, key), is_divided=True)

    def with_adjacent(
        self, *, ahead: bool = False, **values: Column | str
    ) -> DataFrame:
        """Add the lag of ``values``, or the lead if ``ahead``, to this ordering's rows in one scan.

        Results are null at the edge of a group. Unlike running aggregates, this doesn't skip nulls.
        """
        df = self.rows if self.cuts is None else self.cuts.overlap(self.rows)
        offset_fn = lead if ahead else lag
        window = self._slice_window()
        annotated = df.withColumns(
            {name: offset_fn(value).over(window) for name, value in values.items()}
        )
        if self.cuts is None:
            return annotated
        # Deduplicate boundary rows, keeping the copy whose neighbour is in the same slice.
        return annotated.filter(col("_role") != (_CLOSES if ahead else _OPENS)).drop(
            "_role"
        )

    def place(self) -> Column:
        """Return a sequence number that increases within each group but is not consecutive.

        Only valid on rows produced by this ordering.
        """
        row_number = F.row_number().over(self._slice_window()).cast("long")
        if self.cuts is None:
            return row_number
        return shiftleft(col(_SLICE_COL).cast("long"), _ROW_NUMBER_BITS) + row_number

    def annotate_slices(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per aggregate over the row's own slice only, null if there are no values.

        This needs no carry table, so it is a cheap way to pre-filter rows before :meth:`annotate`.
        """
        return self._sliced(df).withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _build_exclusive_window(agg, self._group(), self.by)
                )
                for name, agg in aggs.items()
            }
        )

    def annotate(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, using one shuffle that repeated calls share.

        ``df`` is scanned again for the carry table, so materialize it first if it is expensive.
        """
        df = self._sliced(df)
        annotated = self.annotate_slices(df, **aggs)
        carry_values = dict.fromkeys(aggs, lit(None))
        if self.cuts is not None:
            # Only groups that span a boundary have carry rows, so there are at most two per slice.
            # A key added by ``within`` multiplies that, so check the size before broadcasting.
            carry_df = self._carries(df, aggs)
            if not self.is_divided or can_broadcast(
                carry_df := truncate_lineage(carry_df)
            ):
                carry_df = broadcast(carry_df)
            join_condition = struct(*self.keys, _SLICE_COL) == col("_group")
            annotated = annotated.join(carry_df, join_condition, "left")
            carry_values = {name: col("_carry")[name] for name in aggs}
        merged = {
            name: agg.merge(col(name), carry_values[name]) for name, agg in aggs.items()
        }
        return annotated.withColumns(merged).drop("_group", "_carry")

    def _group(self) -> tuple[str, ...]:
        return self.keys if self.cuts is None else (*self.keys, _SLICE_COL)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self._group()).orderBy(*self.by)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.cuts is None or _SLICE_COL in df.columns
            else self.cuts.assign(df)
        )

    def _summary(self, agg: RunningAggregate) -> Column:
        if agg.aggregate is not _last_non_null:
            return agg.aggregate(agg.value)
        first_or_last = min_by if agg.looks_ahead else max_by
        return first_or_last(agg.value, when(agg.value.isNotNull(), struct(*self.by)))

    def _carries(self, df: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        slice_summaries = df.groupBy(_SLICE_COL, *self.keys).agg(
            *[self._summary(agg).alias(name) for name, agg in aggs.items()]
        )
        # This window spans a whole group, but processes only one row per slice.
        carry_columns = [
            agg.aggregate(col(name))
            .over(_build_exclusive_window(agg, self.keys, [_SLICE_COL]))
            .alias(name)
            for name, agg in aggs.items()
        ]
        carry_df = slice_summaries.select(
            struct(*self.keys, _SLICE_COL).alias("_group"), *carry_columns
        )
        has_carry = reduce(operator.or_, [col(name).isNotNull() for name in aggs])
        return carry_df.filter(has_carry).select(
            "_group", struct(*aggs).alias("_carry")
        )


def build_event_ordering(quotes: DataFrame, at_most: int | None = None) -> Ordering:
    """Order each symbol's quotes by event time, breaking ties by ``quote_id``."""
    return Ordering.of(quotes, ["symbol"], ["ts_ns", "quote_id"], at_most)
