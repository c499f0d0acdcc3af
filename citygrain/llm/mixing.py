"""Mix a corpus to target shares along several dimensions at once, with built-in expressions only.

Targets for source, language and topic can conflict, because the three are correlated.
Iterative proportional fitting (Deming and Stephan, 1940) finds the weights that meet all of them
while staying closest to the original corpus distribution.
"""

import math
import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.text import quoted
from citygrain.llm.frames import uniform
from citygrain.operators.columns import named
from citygrain.operators.joins import (
    Lookup,
    join_summary,
    join_null_safe,
    estimate_table_bytes,
)
from citygrain.runtime import materialize_and_measure

# A target maps the name and token count of one level of a dimension to its relative weight.
Target = Callable[[Column, Column], Column]


def fixed_shares(weights: Mapping[str | None, float]) -> Target:
    """Build a target with a fixed relative weight per level. Unlisted levels are not sampled."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A target weight cannot be negative")
    pairs = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]

    def get_weight(level: Column, _: Column) -> Column:
        weight_map = F.create_map(*(F.lit(part) for pair in pairs for part in pair))
        level_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), level.cast("string")
        )
        return F.when(level.isNull(), float(weights.get(None, 0))).otherwise(
            level_weight
        )

    return get_weight


def tempered(exponent: float) -> Target:
    """Build a target proportional to ``tokens ** exponent``: 1 keeps the shares, 0 is uniform."""
    return lambda _, tokens: F.pow(tokens, exponent)


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Fit a ``share`` for each cell, a combination of levels with its ``tokens`` count.

    Each iteration scales the cells to each dimension's target in turn. Fitting converges when the
    scale factors within every dimension differ by at most ``tolerance`` in one iteration. If empty
    cells make the targets infeasible, it stops with a warning once that error (``target_miss``)
    stops decreasing, or after ``max_iterations``. The cost per iteration is constant.
    """
    cells, metrics = materialize_and_measure(
        cells.filter("tokens > 0").withColumn("mass", F.col("tokens").cast("double")),
        size=estimate_table_bytes(cells),
    )
    size_bytes = metrics["size"]
    factor_columns = {name: f"{name}_factor" for name in targets}
    spread = F.array_max(
        F.array(*(F.max(f) / F.min(f) - 1 for f in factor_columns.values()))
    )
    error = math.inf
    for _ in range(max_iterations):
        for name, factor_column in factor_columns.items():
            target_weight = targets[name](F.col(name), F.sum("tokens"))
            margin = cells.groupBy(name).agg(
                F.try_divide(target_weight, F.sum("mass")).alias(factor_column)
            )
            # A dimension has no more levels than there are cells, so their size is an upper bound.
            cells = join_null_safe(
                cells, Lookup(margin, size_bytes).hinted, [name], "left"
            )
            cells = cells.withColumn("mass", F.col("mass") * F.col(factor_column))
        cells, metrics = materialize_and_measure(
            cells.filter("mass > 0"), mass=F.sum("mass"), spread=spread
        )
        cells = cells.drop(*factor_columns.values())
        previous_error = error
        error = metrics["spread"] or 0.0
        if error <= tolerance or math.isclose(error, previous_error, rel_tol=tolerance):
            break
    if error > tolerance:
        warnings.warn(f"The mix still misses its targets by {error:.1%}", stacklevel=2)
    share = F.try_divide("mass", F.lit(metrics["mass"]))
    return cells.withColumns({"share": share, "target_miss": F.lit(error)}).drop("mass")


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_budget: float,
    tokens_column: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Add each row's ``expected_copies`` and sampled ``copies`` for a mix of ``token_budget``.

    ``targets`` maps columns of ``docs`` to their targets. Only token sums per cell are shuffled, so
    a skewed source costs nothing extra. Below 1, ``expected_copies`` is the sampling probability;
    above 1, the document is repeated and the fractional part is the probability of one more copy,
    so the mix meets its targets in expectation. ``target_miss`` is the fitting error, set for every
    row in a fitted cell; it exceeds ``tolerance`` only if the targets are infeasible. ``docs`` is
    read twice.

    Null is treated as a regular level. The share of a target level missing from the corpus is
    redistributed to the rest. Documents with a null or zero token count are not sampled. The random
    draw depends only on ``doc_id`` and ``seed``, so rows with the same or a null id are each
    counted and get the same draw. Other columns pass through, unless they collide with the three
    output columns. Empty input returns an empty result.
    """
    levels = {f"level_{i}": name for i, name in enumerate(targets)}
    output_columns = ("expected_copies", "copies", "target_miss")
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in output_columns
    ]
    rows = docs.select(
        *named({level: F.col(quoted(name)) for level, name in levels.items()}),
        F.greatest(quoted(tokens_column), F.lit(0)).alias("own_tokens"),
        F.struct(*map(quoted, passthrough_columns)).alias("row"),
    )
    cells = rows.groupBy(*levels).agg(
        F.sum("own_tokens").alias("tokens"), F.count("*").alias("docs")
    )
    fitted = rake(cells, dict(zip(levels, targets.values())), tolerance, max_iterations)

    sampling_rate = F.col("share") * float(token_budget) / F.col("tokens")
    expected_copies = F.coalesce(
        F.when(F.col("own_tokens") > 0, sampling_rate), F.lit(0.0)
    )
    return join_summary(rows, fitted, list(levels), "docs").select(
        "row.*",
        expected_copies.alias("expected_copies"),
        F.floor(expected_copies + uniform(F.lit(seed), "row.doc_id")).alias("copies"),
        "target_miss",
    )
