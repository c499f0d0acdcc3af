"""Min-max scaled scores and equal-interval colour classes, based on table-wide bounds.

The bounds are computed while the table is checkpointed and then added to the plan as literals.
This avoids a second pass, a join or an unpartitioned window.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_scaled
from citygrain.runtime import checkpoint_and_measure


@dataclass(frozen=True)
class Bounds:
    """Minimum and maximum of a column. An empty or all-null column uses the defaults."""

    low: float = 0.0
    high: float = 100.0

    def _position(self, value: Column) -> Column:
        """Normalise to 0 at ``low`` and 1 at ``high``; a constant column maps to 0.5."""
        if self.low == self.high:
            return F.when(value.isNotNull(), 0.5)
        return (value - self.low) / (self.high - self.low)

    def scale(self, value: Column) -> Column:
        """Min-max scale to the range [0, 100], rounded to one decimal."""
        return round_scaled(self._position(value) * 100, 1)

    def inverse_scale(self, value: Column) -> Column:
        """Like :meth:`scale`, but the lowest value scores 100."""
        return Bounds().scale(100 - self.scale(value))

    def interval_class(self, value: Column, nb_classes: int) -> Column:
        """Return the zero-based index of the value's bin among ``nb_classes`` equal-width bins."""
        bin_index = F.least(
            F.floor(self._position(value) * nb_classes), F.lit(nb_classes - 1)
        )
        return F.when(value.isNotNull(), bin_index.cast("int"))


@dataclass(frozen=True)
class Score:
    """A weighted sum of scaled inputs, added in the order of ``weights``."""

    weights: Mapping[str, float]
    lower_is_better: tuple[str, ...] = ()

    def column(self, bounds: Mapping[str, Bounds]) -> Column:
        """Return the score rounded to one decimal, given the bounds of each input."""
        terms = []
        for name, weight in self.weights.items():
            scale = (
                Bounds.inverse_scale if name in self.lower_is_better else Bounds.scale
            )
            terms.append(scale(bounds[name], F.col(name)) * weight)
        return round_scaled(reduce(operator.add, terms), 1)


def measure_bounds(
    df: DataFrame, columns: Iterable[str]
) -> tuple[DataFrame, dict[str, Bounds]]:
    """Checkpoint ``df`` and return it with the bounds of each of ``columns``."""
    min_max_exprs = {
        name: F.expr(f"array(double(min({name})), double(max({name})))")
        for name in columns
    }
    df, metrics = checkpoint_and_measure(df, **min_max_exprs)
    return df, {
        name: Bounds() if low is None else Bounds(low, high)
        for name, (low, high) in metrics.items()
    }


def with_scores(df: DataFrame, scores: Mapping[str, Score]) -> DataFrame:
    """Add a column for each score, scaled to [0, 100] using table-wide bounds."""
    input_cols = {name for score in scores.values() for name in score.weights}
    df, bounds = measure_bounds(df, sorted(input_cols))
    return df.withColumns(
        {name: score.column(bounds) for name, score in scores.items()}
    )
