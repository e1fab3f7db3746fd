"""Window functions over skewed groups that may be too large for one task.

A Spark window sorts each group in a single task. This module first detects oversized groups with
a cheap count and range-partitions them. Each partition is windowed separately, and one summary
row per partition carries values across the boundaries. Without skew, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rallyhouse.operators.hot_keys import find_hot_keys
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.sources.scratch import materialize

_PIECE, _CARRY = "_piece", "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, in ascending `order`. Create with `build_ordered_groups`."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_PIECE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by `condition`. Subsequent operations apply only to the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, *values: Column | str) -> "OrderedGroups":
        """Add a struct of the previous row's `values`, null in a group's first row."""
        return self._with_adjacent(name, F.struct(*values), F.lag, F.max_by)

    def with_next(self, name: str, *values: Column | str) -> "OrderedGroups":
        """Add a struct of the next row's `values`, null in a group's last row."""
        return self._with_adjacent(name, F.struct(*values), F.lead, F.min_by)

    def with_earlier_max(self, name: str, column: str) -> "OrderedGroups":
        """Add the maximum of `column` over the group's preceding rows."""
        return self._with_column(
            name,
            inside=F.max(column).over(_preceding_rows_window(self._inside_piece())),
            summary=F.max(column),
            carry=F.max(_CARRY).over(_preceding_rows_window(self._across_pieces())),
            combine=F.greatest,
        )

    def with_earlier_sum(self, name: str, column: str) -> "OrderedGroups":
        """Add the sum of `column` over the group's preceding rows, 0 in its first row."""
        local_sum = F.zeroifnull(
            F.sum(column).over(_preceding_rows_window(self._inside_piece()))
        )
        return self._with_total(name, local_sum, F.sum(column))

    def with_position(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within the group, as a long."""
        local_row_number = F.row_number().over(self._inside_piece()).cast("long")
        return self._with_total(name, local_row_number, F.count("*"))

    def _with_total(
        self, name: str, inside: Column, summary: Column
    ) -> "OrderedGroups":
        return self._with_column(
            name,
            inside,
            summary,
            carry=F.sum(_CARRY).over(_preceding_rows_window(self._across_pieces())),
            combine=lambda inside, carry: inside + F.zeroifnull(carry),
        )

    def _with_adjacent(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> "OrderedGroups":
        return self._with_column(
            name,
            inside=offset_fn(value).over(self._inside_piece()),
            summary=boundary_agg(value, F.struct(*self.order)),
            carry=offset_fn(_CARRY).over(self._across_pieces()),
            combine=F.coalesce,
        )

    def _with_column(
        self,
        name: str,
        inside: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        if _PIECE not in self._rows.columns:
            return replace(self, _rows=self._rows.withColumn(name, inside))
        # Only groups that span partitions have a carry, so there are fewer carries than partitions.
        carry_df = (
            self._rows.where(F.isnotnull(_PIECE))
            .groupBy(*self.keys, _PIECE)
            .agg(summary.alias(_CARRY))
            .withColumn(_CARRY, carry)
            .where(F.isnotnull(_CARRY))
        )
        windowed = self._rows.withColumn(name, inside)
        result = join_null_safe(
            windowed, F.broadcast(carry_df), [*self.keys, _PIECE], "left"
        )
        result = result.withColumn(name, combine(F.col(name), F.col(_CARRY))).drop(
            _CARRY
        )
        return replace(self, _rows=result)

    def _inside_piece(self) -> WindowSpec:
        split_columns = [_PIECE] if _PIECE in self._rows.columns else []
        return Window.partitionBy(*self.keys, *split_columns).orderBy(*self.order)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_PIECE)


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> OrderedGroups:
    """Group `condense(df)` by `keys` (null-safe). `order_by` must be unique within a group.

    Use `condense` to deduplicate or pre-aggregate rows. If it groups by a superset of `keys`, it
    shares the window's shuffle when all groups are small, and aggregates map-side otherwise.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return OrderedGroups(
            condense(df.repartition(*keys)), tuple(keys), tuple(order_by)
        )
    non_hot_df, hot_df = hot_keys.divided(df)
    # Range bounds are sampled, so materialize the result to give every reader the same partitions.
    range_partitioned = materialize(
        condense(hot_df)
        .repartitionByRange(hot_keys.pieces, *keys, *order_by)
        .withColumn(_PIECE, F.spark_partition_id())
    )
    combined = condense(non_hot_df).unionByName(
        range_partitioned, allowMissingColumns=True
    )
    return OrderedGroups(combined, tuple(keys), tuple(order_by))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
