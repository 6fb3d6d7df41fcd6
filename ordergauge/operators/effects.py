"""Ridge regression on two crossed factors of arbitrary cardinality.

MLlib's regressions hold one coefficient per level in a single vector. Here the coefficients stay
in DataFrames: the first factor is eliminated from the normal equations, and the reduced system is
solved by conjugate gradient. Only four sums per iteration are collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.operators.joins import skew_join
from ordergauge.sources.scratch import Materializer, materialize, workspace

_TOLERANCE = 1e-9
_MAX_STEPS = 1_000


class NotConvergedError(RuntimeError):
    """Raised instead of returning an approximate result when the solver does not converge."""


def fit_crossed_effects(
    cells: DataFrame, factor_a: str, factor_b: str, penalty: float
) -> DataFrame:
    """Minimise ``sum((y - mean - a[factor_a] - b[factor_b]) ** 2) + penalty * sum(effects ** 2)``.

    ``cells`` is a materialized table with one row per pair of non-null levels, holding the
    observation count ``n`` and their ``sum``. Returns each level of ``factor_a`` with its ``n``,
    ``sum`` and ``effect``, and the overall ``mean``.
    """
    mean = cells.agg(F.sum("sum") / F.sum("n")).first()[0] or 0.0
    centred = F.col("sum") - mean * F.col("n")

    def solve_a_effects(
        b_levels: DataFrame, effect_col: str, observed: Column
    ) -> DataFrame:
        """Fit the ``factor_a`` effects to ``observed``, holding the ``factor_b`` effects fixed."""
        joined = skew_join(
            cells, b_levels.select(factor_b, F.col(effect_col).alias("b")), factor_b
        )
        residual_sum = F.sum(observed - F.col("n") * F.col("b"))
        return joined.groupBy(factor_a).agg(
            F.sum("n").alias("n"),
            F.sum("sum").alias("sum"),
            (residual_sum / (F.sum("n") + penalty)).alias("effect"),
        )

    def add_a_contribution(b_levels: DataFrame, a_effects: DataFrame) -> DataFrame:
        """Add ``pull``, the count-weighted sum of ``factor_a`` effects per ``factor_b`` level."""
        joined = skew_join(cells, a_effects.select(factor_a, "effect"), factor_a)
        contribution = F.sum(F.col("n") * F.col("effect")).alias("pull")
        return b_levels.join(joined.groupBy(factor_b).agg(contribution), factor_b)

    def matvec(state: DataFrame) -> DataFrame:
        joined = add_a_contribution(
            state, solve_a_effects(state, "direction", F.lit(0.0))
        )
        product = F.col("diagonal") * F.col("direction") + F.col("pull")
        return joined.withColumn("product", product).drop("pull")

    b_totals = cells.groupBy(factor_b).agg(
        (F.sum("n") + penalty).alias("diagonal"),
        F.sum(centred).alias("residual"),
        F.lit(0.0).alias("solution"),
    )
    initial = add_a_contribution(
        b_totals, solve_a_effects(b_totals, "solution", centred)
    )
    initial = initial.withColumn("residual", F.col("residual") - F.col("pull")).drop(
        "pull"
    )
    with workspace(cells.sparkSession) as materializer:
        solved = _solve_conjugate_gradient(materializer(initial), matvec, materializer)
        return materialize(
            solve_a_effects(solved, "solution", centred).withColumn("mean", F.lit(mean))
        )


def _solve_conjugate_gradient(
    state: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    materializer: Materializer,
) -> DataFrame:
    """Update ``solution`` until ``residual`` is within tolerance, preconditioned by ``diagonal``.

    ``matvec`` adds the ``product`` column: the system matrix times ``direction``.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("diagonal")
    state = state.withColumn("direction", residual / diagonal)
    threshold = None
    for _ in range(_MAX_STEPS):
        state = materializer(matvec(state))
        error, curvature, cross_term, square_term = state.agg(
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if not error:
            return state
        threshold = threshold or error * _TOLERANCE**2
        step_size = error / curvature
        state = state.withColumns(
            {
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        # Expanding the square gives the next error without another pass over the table.
        next_error = error - 2 * step_size * cross_term + step_size**2 * square_term
        if next_error <= threshold:
            return state
        next_direction = residual / diagonal + next_error / error * direction
        state = state.withColumn("direction", next_direction)
    raise NotConvergedError(f"the effects still move after {_MAX_STEPS} steps")
