"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task. Here a group can be cut into consecutive slices
that are sorted separately. Each slice is first reduced to one summary row; a small window over
those summaries finds what came before the slice; and that is put at the head of the slice as an
extra seed row. The ordinary window then gives the same answers as it would over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pageworth.runtime import union_all

_SEED = "_is_seed"


class FrameExtent(Enum):
    BEFORE = auto()
    SO_FAR = auto()
    OVERALL = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over part of a row's group.

    `aggregate` must give the same answer when applied to partial results, as sum, min and max do.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    reach: FrameExtent


def agg_preceding(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowAggregate:
    """Fold the rows that are sorted before the current one."""
    return WindowAggregate(aggregate, _as_column(value), FrameExtent.BEFORE)


def agg_cumulative(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowAggregate:
    """Fold the rows up to the current one, including all that tie with it."""
    return WindowAggregate(aggregate, _as_column(value), FrameExtent.SO_FAR)


def agg_overall(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowAggregate:
    """Fold the whole group."""
    return WindowAggregate(aggregate, _as_column(value), FrameExtent.OVERALL)


@dataclass(frozen=True)
class Sequences:
    """Groups of rows, each in order.

    Attributes:
        keys: the columns that identify a group.
        order: the columns that order it.
        descending: walk the group backwards; nulls then come last.
        slice: a column that never falls as the first `order` column rises. If it is given, no task
            holds more of a group than one slice, or one row per slice.
        partitioned_by: the columns that rows are already partitioned by, if any; `slice` must be
            among them. Only the seed rows are then shuffled.
        sliced: a condition that is false for groups known to be one slice, which need no seeds.
        tied_slices: an expression on `slice` that is equal for slices whose rows all tie in order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    slice: str | None = None
    partitioned_by: Sequence[str] = ()
    sliced: str = "true"
    tied_slices: str | None = None

    def previous(self, rows: DataFrame, **sources: str) -> DataFrame:
        """Add, under each given name, that column of the row before; null in a group's first."""
        if self.slice:
            last = F.min if self.descending else F.max
            carried = F.struct(*dict.fromkeys([*self.order, *sources.values()]))
            ends = self._slices(rows).agg(last(carried).alias("row"))
            seeds = ends.withColumn("row", F.lag("row").over(self._across_slices()))
            seeds = seeds.filter("row IS NOT NULL").select(*self._slice_keys, "row.*")
            rows = self._with_seeds(rows, seeds)
        window = self._within_slice()
        lagged = {name: F.lag(source).over(window) for name, source in sources.items()}
        return self._without_seeds(rows.withColumns(lagged))

    def fold(
        self,
        rows: DataFrame,
        outline: DataFrame | None = None,
        **folds: WindowAggregate,
    ) -> DataFrame:
        """Add one column per fold. All of them share one sort.

        Summarising the slices takes a second pass over `rows`, or over `outline`: any cheaper rows
        that cover the same slices and fold to the same totals in each.
        """
        values = {name: fold.value for name, fold in folds.items()}
        if self.slice:
            seeds = self._fold_slices(rows if outline is None else outline, folds)
            rows = self._with_seeds(rows.withColumns(values), seeds)
            values = {name: F.col(name) for name in folds}
        window = self._within_slice()
        folded = {
            name: fold.aggregate(values[name]).over(_apply_frame(window, fold.reach))
            for name, fold in folds.items()
        }
        return self._without_seeds(rows.withColumns(folded))

    def _fold_slices(
        self, rows: DataFrame, folds: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Each slice's seeds: one for the slices before it and, if needed, one for those after."""
        totals = self._slices(rows).agg(
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
        )

        def seed(names: Collection[str], reverse: bool, *within: Column) -> Column:
            others = _apply_frame(
                self._across_slices(reverse, *within), FrameExtent.BEFORE
            )
            carried = {name: folds[name].aggregate(name).over(others) for name in names}
            return F.struct(
                *(carried.get(name, F.lit(None)).alias(name) for name in folds)
            )

        seeds = [seed(folds, reverse=False)]
        whole = [
            name for name, fold in folds.items() if fold.reach is FrameExtent.OVERALL
        ]
        if whole:
            seeds.append(seed(whole, reverse=True))
        with_ties = [
            name for name, fold in folds.items() if fold.reach is FrameExtent.SO_FAR
        ]
        if with_ties and self.tied_slices:
            seeds.append(seed(with_ties, True, F.expr(self.tied_slices)))
        totals = totals.withColumn("seeds", F.array(*seeds))
        return totals.select(*self._slice_keys, F.inline("seeds"))

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, self.slice] if self.slice else list(self.keys)

    def _slices(self, rows: DataFrame) -> GroupedData:
        return rows.filter(self.sliced).groupBy(*self._slice_keys)

    def _within_slice(self) -> WindowSpec:
        order = (
            [F.desc(name) for name in self.order]
            if self.descending
            else list(self.order)
        )
        seed_first = [F.desc(_SEED)] if self.slice else []
        return Window.partitionBy(*self._slice_keys).orderBy(*seed_first, *order)

    def _across_slices(self, reverse: bool = False, *within: Column) -> WindowSpec:
        direction = F.desc if self.descending != reverse else F.asc
        return Window.partitionBy(*self.keys, *within).orderBy(direction(self.slice))

    def _with_seeds(self, rows: DataFrame, seeds: DataFrame) -> DataFrame:
        seeds = seeds.withColumn(_SEED, F.lit(True))
        if self.partitioned_by:
            return union_all(rows, seeds.repartition(*self.partitioned_by))
        # Without this, rows that happen to be partitioned by the keys alone would stay so.
        return union_all(rows, seeds).repartition(*self._slice_keys)

    def _without_seeds(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"{_SEED} IS NULL").drop(_SEED) if self.slice else rows


def _apply_frame(window: WindowSpec, reach: FrameExtent) -> WindowSpec:
    if reach is FrameExtent.SO_FAR:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_row = -1 if reach is FrameExtent.BEFORE else Window.unboundedFollowing
    return window.rowsBetween(Window.unboundedPreceding, last_row)


def _as_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value
