"""Fixed-effects least squares regression, fitted from a single aggregation over the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of factor level combinations (cells); each is one row of the design matrix.
_MAX_CELLS = 100_000


@dataclass(frozen=True)
class FixedEffects:
    """A fitted linear model: ``intercept + slope * covariate`` plus one effect per factor.

    Effects are centred over the training rows, so an unseen or null level contributes zero.
    """

    covariate: str
    intercept: float
    slope: float
    effects: Mapping[str, Mapping[Any, float]]
    nb_rows: Mapping[str, Mapping[Any, int]]

    def effect(self, factor: str) -> Column:
        """Return the effect of each row's level of ``factor``."""
        level_effects = self.effects[factor]
        lookup = F.map_from_arrays(
            F.lit(list(level_effects)), F.lit(list(level_effects.values()))
        )
        return F.coalesce(lookup[F.col(factor)], F.lit(0.0))

    def prediction(self) -> Column:
        """Return the predicted response for each row."""
        baseline = F.col(self.covariate) * self.slope + self.intercept
        return sum(map(self.effect, self.effects), baseline)


def fit_fixed_effects(
    df: DataFrame, response: str, covariate: str, factors: Sequence[str]
) -> FixedEffects | None:
    """Fit ordinary least squares on the rows without nulls; return ``None`` if there are none.

    For each combination of factor levels (a cell), the count, means, variance and covariance are
    sufficient statistics. Spark aggregates the table to those cells, so the amount of data
    collected depends on the number of levels and not on the number of rows.
    """
    cells = (
        df.dropna(subset=[response, covariate, *factors])
        .groupBy(*factors)
        .agg(
            F.count("*").alias("rows"),
            F.avg(covariate).alias("x"),
            F.avg(response).alias("y"),
            F.var_pop(covariate).alias("xx"),
            F.covar_pop(covariate, response).alias("xy"),
        )
        .orderBy(*factors)
        .take(_MAX_CELLS + 1)
    )
    if len(cells) > _MAX_CELLS:
        raise ValueError(
            f"The factors {factors} have more than {_MAX_CELLS} combinations"
        )
    if not cells:
        return None

    counts, mean_x, mean_y, var_x, cov_xy = np.array(
        [cell[len(factors) :] for cell in cells], dtype=float
    ).T
    terms = [
        (name, level)
        for name in factors
        for level in sorted({cell[name] for cell in cells})
    ]
    dummies = np.array(
        [[cell[name] == level for name, level in terms] for cell in cells], float
    )
    # One weighted equation per cell, plus one for the pooled within-cell variation.
    within_norm = math.sqrt(counts @ var_x)
    design = np.vstack(
        [
            np.column_stack([mean_x, dummies]) * np.sqrt(counts)[:, None],
            [within_norm] + [0.0] * len(terms),
        ]
    )
    target = np.append(
        mean_y * np.sqrt(counts), counts @ cov_xy / within_norm if within_norm else 0.0
    )
    slope, *raw_effects = np.linalg.lstsq(design, target, rcond=1e-11)[0].tolist()

    effects: dict[str, dict[Any, float]] = {name: {} for name in factors}
    nb_rows: dict[str, dict[Any, int]] = {name: {} for name in factors}
    for (name, level), effect, count in zip(
        terms, raw_effects, counts @ dummies, strict=True
    ):
        effects[name][level], nb_rows[name][level] = effect, int(count)
    intercept = 0.0
    for name, level_effects in effects.items():
        mean_effect = float(
            np.average(
                list(level_effects.values()), weights=list(nb_rows[name].values())
            )
        )
        effects[name] = {
            level: effect - mean_effect for level, effect in level_effects.items()
        }
        intercept += mean_effect
    return FixedEffects(covariate, intercept, slope, effects, nb_rows)
