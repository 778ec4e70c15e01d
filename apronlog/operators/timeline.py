"""Exact running aggregates per key in log order, with handling for heavily skewed keys.

A plain window sends all rows of a key to one task. Here a hot key is range-partitioned by position
into slices that are scanned in parallel. Each slice is also aggregated to a one-row summary, and the
same scan over those summaries gives each slice the contribution of the others. All other keys form
a single slice, so the rows themselves are shuffled and sorted once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    lag,
    last,
    lead,
    lit,
    min_by,
    zeroifnull,
)

from apronlog.functions.latest import last_written, position
from apronlog.operators.skew import HotKeys

_timeline_ids = count()


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate computed for each row over the rows with the same key.

    ``scan`` evaluates ``value`` over a window. For a hot key, ``summarize`` aggregates a slice, given
    the order columns, and ``combine`` merges the within-slice result with the cross-slice result.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = True


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_rows(w)),
        last_written,
        coalesce,
    )


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum over the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, w: F.max(v).over(_preceding_rows(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def max_overall(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum over all rows of the key, including following rows."""
    return RunningAggregate(
        value, lambda v, w: F.max(v).over(_all(w)), lambda v, _: F.max(v), greatest
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        lambda v, w: zeroifnull(F.sum(v).over(_preceding_rows(w))),
        lambda v, _: F.sum(v),
        lambda within_slice, cross_slice: within_slice + zeroifnull(cross_slice),
        ignores_copies=False,
    )


def next_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the next row's value, or null for the last row. ``value`` must not be null."""
    return RunningAggregate(
        value,
        lambda v, w: lead(v).over(w),
        lambda v, order: min_by(v, position(order)),
        coalesce,
        ignores_copies=False,
    )


class Timeline:
    """The sort order within each key and the slice boundaries of the hot keys.

    Successive scans on the same timeline reuse one shuffle and sort.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        """Detect hot keys by sampling ``like``: the data to scan, or a cheaper, similarly distributed DataFrame."""
        self._keys = list(keys)
        self._order = list(order)
        self._hot = HotKeys.find(like, keys, order)
        self._slice = f"_slice_{next(_timeline_ids)}"

    def scan(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        distinct: bool = False,
    ) -> DataFrame:
        """Add one column to ``df`` for each entry in ``aggregates``.

        Rows are deduplicated on the key and order columns; set ``distinct`` if they are already
        unique. Order columns must not be null. Rows with a null key are retained, but their
        aggregate values are undefined.
        """
        if not distinct and not all(agg.ignores_copies for agg in aggregates.values()):
            df = df.dropDuplicates(self._keys + self._order)
            distinct = True
        if not self._hot:
            return self._scan_groups(df, self._keys, aggregates, distinct)

        if self._hot.has_hot_copies and not distinct:
            df = self._without_hot_copies(df)
        if self._slice not in df.columns:
            df = self._hot.with_slice(df, self._slice)
        partition_cols = [*self._keys, self._slice]
        within_slice_df = self._scan_groups(df, partition_cols, aggregates, distinct)
        combined_cols = {
            name: agg.combine(col(name), col(f"_far_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            within_slice_df.join(
                self._from_other_slices(df, aggregates), partition_cols, "left"
            )
            .withColumns(combined_cols)
            .drop(*[f"_far_{name}" for name in aggregates])
        )

    def _without_hot_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows, using partial aggregation before the shuffle."""
        is_hot = self._hot.is_hot()
        return df.filter(~is_hot).unionByName(
            df.filter(is_hot).dropDuplicates(self._keys + self._order)
        )

    def _scan_groups(
        self,
        df: DataFrame,
        partition_cols: list[str],
        aggregates: Mapping[str, RunningAggregate],
        distinct: bool,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        columns = {
            name: agg.scan(agg.value, window) for name, agg in aggregates.items()
        }
        if distinct:
            return df.withColumns(columns)
        is_duplicate = lit(True)
        for name in self._order:
            is_duplicate &= equal_null(lag(name).over(window), name)
        return (
            df.withColumns({**columns, "_is_copy": is_duplicate})
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def _from_other_slices(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per hot-key slice with the running aggregates over the key's other slices."""
        cross_slice_aggs = {f"_far_{name}": agg for name, agg in aggregates.items()}
        summaries = (
            df.filter(self._hot.is_hot())
            .groupBy(*self._keys, self._slice)
            .agg(
                *[
                    agg.summarize(agg.value, self._order).alias(name)
                    for name, agg in cross_slice_aggs.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(self._slice)
        return summaries.withColumns(
            {
                name: agg.scan(col(name), window)
                for name, agg in cross_slice_aggs.items()
            }
        )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Deduplicate ``df`` and add the running ``aggregates``; see ``Timeline.scan``."""
    return Timeline(df, keys, order).scan(df, aggregates)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    first: int = 1,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, sorted by ``order``, which must be unique.

    ``df`` is read several times, so it should come directly from storage. If it is the output of a
    shuffle, pass stored data with the same distribution of ``order`` as ``like`` to sample instead.
    """
    timeline = Timeline(df if like is None else like, [], order)
    numbered_df = timeline.scan(df, {name: sum_before(lit(1))}, distinct=True)
    return numbered_df.select(*df.columns, (col(name) + first).alias(name))
