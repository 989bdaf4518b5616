"""Skew-aware window functions over ordered series that may be too large for a single task.

`Window.partitionBy("symbol")` sends all rows of a symbol to one task. `Series` does that for
non-skewed keys only. Hot keys are range-partitioned into slices that are windowed in parallel.
Results stay exact because overlap rows or partial aggregates are passed across slice boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from tickloom.operators.skew import HotKeys, Transform
from tickloom.session import hot_key_rows
from tickloom.storage import materialize

_SLICE_COL = "_slice"
_FRAME_END = {
    "before": -1,
    "through": Window.currentRow,
    "all": Window.unboundedFollowing,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of the SQL expression `value` over a series, ignoring nulls.

    `span` sets the window frame: rows `before` the current row, rows `through` it, or `all` rows.
    """

    how: Literal["sum", "min", "max", "last"]
    value: str
    span: Literal["before", "through", "all"] = "through"

    def over(self, window: WindowSpec) -> Column:
        agg_sql = (
            f"last({self.value}, true)"
            if self.how == "last"
            else f"{self.how}({self.value})"
        )
        frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_END[self.span])
        return expr(agg_sql).over(frame)

    def of_group(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate over a whole group, independent of input row order."""
        if self.how != "last":
            return expr(f"{self.how}({self.value})")
        sort_key = (
            f"IF(({self.value}) IS NOT NULL, struct({', '.join(order_by)}), NULL)"
        )
        return expr(f"max_by({self.value}, {sort_key})")

    def continued(self, local_col: str, carry_col: str) -> Column:
        """Merge a slice's local result with the aggregate carried in from other slices."""
        if self.span == "all":
            return coalesce(carry_col, local_col)
        if self.how == "sum":
            return expr(
                f"coalesce({local_col} + {carry_col}, {local_col}, {carry_col})"
            )
        return {"min": least, "max": greatest, "last": coalesce}[self.how](
            local_col, carry_col
        )


@dataclass(frozen=True)
class Series:
    """Rows partitioned into one series per value of `keys`, sorted ascending by `order`.

    Keys must not be null, and `order` must be unique within each series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        reduce: Transform = lambda df: df,
        sized_by: DataFrame | None = None,
        tasks: int | None = None,
    ) -> "Series":
        """Partition `df` into ordered series.

        `reduce` first deduplicates, aggregates or filters within each key. For non-skewed keys it
        shares the window shuffle, and for hot keys it runs before slicing. Hot keys are detected
        from `sized_by` if given, which avoids recomputing `df` just to count its rows.
        `tasks` sets the partition count for non-skewed keys; by default, Spark chooses it.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        partitioning = keys if tasks is None else (tasks, *keys)
        hot_keys = HotKeys.find(df if sized_by is None else sized_by, keys, tasks=tasks)
        if not hot_keys:
            return cls(keys, order_by, reduce(df.repartition(*partitioning)))
        # Materialize first so that sampling for the range bounds does not rescan the whole table.
        hot_rows = materialize(reduce(df.filter(hot_keys.condition)))
        partitioned = hot_rows.repartitionByRange(
            _n_slices(hot_rows, hot_keys), *keys, *order_by
        )
        # Range bounds come from a sample, so materialize to keep the slices stable across reuse.
        sliced = materialize(partitioned.withColumn(_SLICE_COL, spark_partition_id()))
        return cls(
            keys,
            order_by,
            reduce(df.filter(~hot_keys.condition).repartition(*partitioning)),
            sliced,
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including any added columns."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COL))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced)

    def backwards(self) -> "Series":
        """Reverse each series by negating the `order` columns, which must be numeric."""
        negated = self.with_columns(**{name: -col(name) for name in self.order})
        if negated.sliced is None:
            return negated
        return replace(
            negated, sliced=negated.sliced.withColumn(_SLICE_COL, -col(_SLICE_COL))
        )

    def with_previous(self, **columns: str) -> "Series":
        """Add lag columns, given as `alias="source"`; null in the first row of each series."""
        return self.sliding(
            lambda window: {
                alias: lag(source).over(window) for alias, source in columns.items()
            },
            before=1,
        )

    def with_next(self, **columns: str) -> "Series":
        """Add lead columns, given as `alias="source"`; null in the last row of each series."""
        return self.sliding(
            lambda window: {
                alias: lead(source).over(window) for alias, source in columns.items()
            },
            after=1,
        )

    def numbered(self, name: str = "position") -> "Series":
        """Add a 1-based, 64-bit row number within each series."""
        return self.running(**{name: RunningAggregate("sum", "1")})

    def sliding(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that read at most `before` preceding and `after` following rows."""
        whole = self.whole.withColumns(build_columns(self._window()))
        if self.sliced is None:
            return replace(self, whole=whole)
        padded = self.sliced.withColumn("_borrowed", lit(False))
        for n_rows, direction in ((before, 1), (after, -1)):
            if n_rows:
                padded = padded.unionByName(self._lend_edges(n_rows, direction))
        sliced = padded.withColumns(build_columns(self._window(_SLICE_COL)))
        return replace(
            self, whole=whole, sliced=sliced.filter("NOT _borrowed").drop("_borrowed")
        )

    def running(self, **aggregates: RunningAggregate) -> "Series":
        """Add cumulative aggregates computed from the start of each series."""

        def apply_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        whole = apply_aggregates(self.whole, self._window())
        if self.sliced is None:
            return replace(self, whole=whole)
        merged = {
            name: agg.continued(name, f"_carried_{name}")
            for name, agg in aggregates.items()
        }
        sliced = (
            apply_aggregates(self.sliced, self._window(_SLICE_COL))
            .join(
                broadcast(self._carried(aggregates)), [*self.keys, _SLICE_COL], "left"
            )
            .withColumns(merged)
            .drop(*[f"_carried_{name}" for name in aggregates])
        )
        return replace(self, whole=whole, sliced=sliced)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(*self.order)

    def _shortest_slice(self) -> int:
        return (
            self.sliced.groupBy(_SLICE_COL).count().agg(F.min("count")).first()[0] or 1
        )

    def _lend_edges(self, n_rows: int, direction: int) -> DataFrame:
        """Replicate `n_rows` boundary rows of each slice to later (+1) or earlier (-1) slices."""
        sort_cols = map(desc if direction > 0 else asc, self.order)
        rank = row_number().over(
            Window.partitionBy(_SLICE_COL, *self.keys).orderBy(*sort_cols)
        )
        n_targets = 1 if n_rows == 1 else math.ceil(n_rows / self._shortest_slice())
        target_slices = f"sequence({_SLICE_COL} + {direction}, {_SLICE_COL} + {direction * n_targets})"
        return (
            self.sliced.withColumn("_depth", rank)
            .filter(f"_depth <= {n_rows}")
            .withColumn(_SLICE_COL, expr(f"explode({target_slices})"))
            .withColumn("_borrowed", lit(True))
            .drop("_depth")
        )

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each slice from the other slices of its series.

        Only one series can cross each slice boundary, so there are at most two rows per slice.
        """
        per_slice = self.sliced.groupBy(*self.keys, _SLICE_COL).agg(
            *[agg.of_group(self.order).alias(name) for name, agg in aggregates.items()]
        )
        window = Window.partitionBy(*self.keys)
        carry_cols = [
            RunningAggregate(agg.how, name, "all" if agg.span == "all" else "before")
            .over(window.orderBy(_SLICE_COL))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        n_slices = count("*").over(window).alias("_n_slices")
        split_series = per_slice.select(
            *self.keys, _SLICE_COL, *carry_cols, n_slices
        ).filter("_n_slices > 1")
        return split_series.drop("_n_slices")


def _n_slices(hot_rows: DataFrame, hot_keys: HotKeys) -> int:
    """Return the number of slices to use for the hot keys.

    Each slice costs a task and a file, so tiny slices are avoided once every core has one.
    """
    spark = hot_rows.sparkSession
    required_slices = math.ceil(hot_rows.count() / max(1, hot_key_rows(spark)))
    return min(
        hot_keys.pieces, max(required_slices, spark.sparkContext.defaultParallelism)
    )
