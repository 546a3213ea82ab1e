"""Estimate each sales rep's effect on the discount rate, controlling for customer effects.

The model is `rate = mean + rep effect + customer effect`, fitted by ridge regression. Given the
rep effects, each customer effect is a shrunken mean and can be eliminated. This leaves a symmetric
positive definite system with one equation per rep. It is solved by conjugate gradient, with every
vector stored in a DataFrame and one pass over the (rep, customer) pairs per iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import find_hot_join_keys, lookup_join
from salesmart.session import materialize

REP = "sales_rep_key"
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 500


def fit_rep_discount_effects(fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each rep's count of lines with a discount rate, `mean_rate` and `rep_effect`."""
    rate = F.col("discount_amount").cast("double") / F.col("gross_amount").cast(
        "double"
    )
    pairs = materialize(
        fact.where("gross_amount > 0 AND discount_amount IS NOT NULL")
        .groupBy(REP, "customer_key")
        .agg(F.count("*").alias("lines"), F.sum(rate).alias("rates")),
        "rep-customer-pairs",
    )
    mean_rate = F.try_divide(F.sum("rates"), F.sum("lines"))
    reps = pairs.groupBy(REP).agg(
        F.sum("lines").alias("line_count"), mean_rate.alias("mean_rate")
    )
    centered_rates = F.col("rates") - F.col("lines") * (
        pairs.agg(mean_rate).first()[0] or 0.0
    )
    return reps.join(_solve_conjugate_gradient(pairs, centered_rates, penalty), REP)


def _customer_total(amount: Column | str) -> Column:
    """Sum `amount` per customer. Each has at most one row per rep, so there are no hot keys."""
    return F.sum(amount).over(Window.partitionBy("customer_key"))


def _sum_by_rep(pairs: DataFrame, **amounts: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in amounts]
    return pairs.withColumns(amounts).groupBy(REP).agg(*sums)


def _solve_conjugate_gradient(
    pairs: DataFrame, centered_rates: Column, penalty: float
) -> DataFrame:
    """Run preconditioned conjugate gradient with one inner-product aggregation per iteration."""
    line_count, residual, preconditioned, matvec = map(
        F.col, ["lines", "residual", "guess", "response"]
    )
    weight = line_count / (_customer_total(line_count) + penalty)

    def residualize(amount: Column) -> Column:
        """Subtract the customer effect from a pair's `amount`."""
        return amount - weight * _customer_total(amount)

    initial_state = _sum_by_rep(
        pairs, residual=residualize(centered_rates), diagonal=line_count * (1 - weight)
    )
    zeros = dict.fromkeys(["rep_effect", "direction", "direction_response"], F.lit(0.0))
    state = materialize(initial_state.withColumns(zeros), "rep-effects")
    hot_keys = find_hot_join_keys(pairs, state, [REP])
    previous_rho, alpha = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn("guess", residual / (F.col("diagonal") + penalty))
        joined = lookup_join(pairs, state.select(REP, "guess"), REP, hot=hot_keys)
        matvec_by_rep = _sum_by_rep(
            joined, response=residualize(line_count * preconditioned)
        )
        state = state.join(matvec_by_rep, REP).withColumn(
            "response", matvec + penalty * preconditioned
        )
        state = materialize(state, "rep-effects")
        inner_products = map(
            F.sum, [residual**2, residual * preconditioned, matvec * preconditioned]
        )
        squared_norm, rho, curvature = state.agg(*inner_products).first()
        # All eigenvalues are >= penalty, so each effect's error is at most ||residual|| / penalty.
        if (squared_norm or 0.0) ** 0.5 <= _TOLERANCE * penalty:
            return state.select(REP, "rep_effect")
        beta = rho / previous_rho
        previous_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_response")
        updates = {
            "direction": direction,
            "direction_response": direction_matvec,
            "rep_effect": F.col("rep_effect") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(updates).drop("response")
    raise ArithmeticError(f"rep effects did not converge in {_MAX_ITERATIONS} passes")
