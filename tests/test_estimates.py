"""Validate sketches against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.estimates import costs, discounts, forecast, segments, sketches
from salesmart.model.star import Star
from salesmart.queries import estimates
from salesmart.queries.context import open_star
from salesmart.queries.shared_sql import CALENDAR_CTE, NET_REVENUE
from tests.support import (
    assert_same_table,
    collect_multiset,
    create_df,
    read_rows,
    run_sql,
    collect_tuples,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""WITH {CALENDAR_CTE}
        SELECT 2 - bit_count(grouping(year, month_num)), year, month_num, count(*),
            count(DISTINCT order_id), count(DISTINCT customer_key)
        FROM fact_sales JOIN calendar USING (date_key)
        GROUP BY ROLLUP (year, month_num) HAVING count(*) > 0""",
        data_dir,
    )
    expected = {row[:4]: row[4:] for row in collect_tuples(exact)}
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(estimates.approx_distinct_rollup(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for period, counts in expected.items():
        assert actual[period] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        """SELECT segment, category, list(net_amount ORDER BY net_amount)
        FROM fact_sales LEFT JOIN dim_customer USING (customer_key)
            LEFT JOIN dim_product USING (product_key)
        WHERE net_amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    amounts = {row[:2]: row[2] for row in collect_tuples(exact)}
    rows = estimates.approx_line_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        values = amounts[row.segment, row.category]
        assert row.line_count == len(values)
        assert row.mean_value == pytest.approx(float(sum(values) / len(values)))
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_frequent_customers(result_df, line_counts: Counter) -> None:
    region_counts = Counter()
    for (region, _), count in line_counts.items():
        region_counts[region] += count
    actual = {(row.region_key, row.customer_key): row for row in result_df.collect()}
    assert actual.keys() >= {
        key
        for key, count in line_counts.items()
        if count >= 0.02 * region_counts[key[0]]
    }
    for key, row in actual.items():
        assert row.region_lines == region_counts[row.region_key]
        assert line_counts[key] >= 0.01 * row.region_lines
        assert abs(row.approx_lines - line_counts[key]) <= 0.01 * row.region_lines


def test_finds_frequent_customers(spark, data_dir):
    line_counts = collect_multiset(
        run_sql("SELECT region_key, customer_key FROM fact_sales", data_dir)
    )
    assert_frequent_customers(
        estimates.approx_frequent_customers(spark, data_dir), line_counts
    )


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    fact_df = spark.range(200_000).selectExpr(
        "1L AS region_key", "if(id % 50 = 0, -1, if(id < 1900, -2, id)) AS customer_key"
    )
    assert_frequent_customers(
        sketches.frequent_customers(Star({"fact_sales": fact_df})),
        collect_multiset(fact_df),
    )


def assert_ridge_solution(result_df, data_dir: str) -> None:
    lines = run_sql(
        """SELECT sales_rep_key, customer_key, discount_amount / gross_amount AS rate
        FROM fact_sales WHERE gross_amount > 0 AND discount_amount IS NOT NULL""",
        data_dir,
    ).to_pandas()
    reps, rep_idx = np.unique(lines.sales_rep_key, return_inverse=True)
    customers, customer_idx = np.unique(lines.customer_key, return_inverse=True)
    num_features = len(reps) + len(customers)
    feature_indices = (rep_idx, customer_idx + len(reps))
    normal_matrix = 10 * np.eye(num_features)
    rhs = np.zeros(num_features)
    for row_idx in feature_indices:
        np.add.at(rhs, row_idx, lines.rate - lines.rate.mean())
        for col_idx in feature_indices:
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    actual = result_df.orderBy("sales_rep_key").toPandas()
    rates = lines.groupby("sales_rep_key").rate
    assert list(actual.sales_rep_key) == list(reps)
    assert list(actual.line_count) == list(rates.size())
    assert list(actual.mean_rate) == pytest.approx(list(rates.mean()))
    effects = np.linalg.solve(normal_matrix, rhs)[: len(reps)]
    assert list(actual.rep_effect) == pytest.approx(list(effects), abs=1e-5)


def test_rep_effects_match_ridge_solution(spark, data_dir):
    assert_ridge_solution(estimates.rep_discount_effects(spark, data_dir), data_dir)


def test_fit_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    star = open_star(spark, sample_dir)
    monkeypatch.setattr(discounts, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        discounts.fit_rep_discount_effects(star.lines())
    with pytest.raises(ArithmeticError):
        segments.predict_segments(star)


def test_clusters_are_converged_compact_and_numbered_by_revenue(spark, data_dir):
    clustered = estimates.customer_clusters(spark, data_dir).toArrow()
    profiles = run_sql(
        f"""WITH {CALENDAR_CTE}
        SELECT customer_key, DATE '2026-01-01' - max(full_date) AS recency_days,
            count(DISTINCT order_id) AS order_count, {NET_REVENUE} AS net_revenue
        FROM fact_sales JOIN calendar USING (date_key) JOIN dim_customer USING (customer_key)
        WHERE net_amount > 0 GROUP BY 1""",
        data_dir,
    )
    assert_same_table(clustered.drop_columns("cluster_no"), profiles)
    if not clustered.num_rows:
        return
    features = np.array([row[1:4] for row in collect_tuples(clustered)], dtype=float)
    labels = clustered["cluster_no"].to_numpy() - 1
    points = (np.log1p(features) - np.log1p(features).mean(0)) / np.log1p(features).std(
        0
    )
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2
    mean_revenues = [features[labels == label, 2].mean() for label in range(4)]
    assert mean_revenues == sorted(mean_revenues)


@pytest.mark.parametrize("revenues", [[5], [5, 5, 9], [1] * 50 + [2, 1000, 1001]])
def test_each_distinct_profile_gets_own_cluster_when_at_most_k_profiles(
    spark, revenues
):
    schema = "customer_key long, recency_days long, order_count long, net_revenue decimal(28,2)"
    profiles_df = create_df(
        spark, schema, [(key, 3, 1, revenue) for key, revenue in enumerate(revenues)]
    )
    clustered_df = segments.cluster_customers(profiles_df).select(
        "cluster_no", "net_revenue"
    )
    assert set(collect_tuples(clustered_df)) == set(
        enumerate(sorted(set(revenues)), start=1)
    )


def test_forecast_covers_every_continent_and_day(spark, data_dir):
    actual = estimates.revenue_forecast(spark, data_dir).toArrow()
    expected = run_sql(
        f"""WITH {CALENDAR_CTE},
        sales AS (
            FROM fact_sales JOIN calendar USING (date_key) JOIN dim_region USING (region_key)),
        grid AS (
            SELECT continent, DATE '2025-10-01' + CAST(unnest(range(92)) AS INT) AS full_date
            FROM (SELECT DISTINCT continent FROM dim_region WHERE continent IS NOT NULL))
        SELECT continent, full_date, coalesce({NET_REVENUE}, 0) AS actual_revenue,
            (SELECT coalesce(sum(net_amount), 0) / 1004 FROM sales AS past
                WHERE past.continent = grid.continent AND past.date_key <= 20250930
            ) AS baseline_revenue
        FROM grid LEFT JOIN sales USING (continent, full_date) GROUP BY 1, 2""",
        data_dir,
    )
    assert_same_table(actual.drop_columns("forecast_revenue"), expected)
    assert np.isfinite(actual["forecast_revenue"].to_numpy()).all()


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    star = open_star(spark, sample_dir)
    cutoff = date(2025, 9, 30)
    result_df = forecast.forecast_revenue(star, cutoff)
    error, baseline_error = result_df.selectExpr(
        "sum(abs(forecast_revenue - actual_revenue))",
        "sum(abs(baseline_revenue - actual_revenue))",
    ).first()
    assert error <= 0.9 * baseline_error
    truncated_star = star.with_tables(
        fact_sales=star.lines().where("date_key <= 20250930")
    )
    truncated_result_df = forecast.forecast_revenue(truncated_star, cutoff).drop(
        "actual_revenue"
    )
    assert_same_table(
        truncated_result_df.toArrow(), result_df.drop("actual_revenue").toArrow()
    )


def test_cost_ratios_cover_every_recent_sale(spark, data_dir):
    actual = estimates.cost_ratio_model(spark, data_dir).toArrow()
    expected = run_sql(
        """SELECT order_id, date_key, product_key, net_amount, cost_amount / net_amount actual_ratio
        FROM fact_sales WHERE net_amount > 0 AND date_key >= 20250101""",
        data_dir,
    )
    assert_same_table(actual.drop_columns("predicted_ratio"), expected)
    assert all(0 <= ratio <= 1 for ratio in actual["predicted_ratio"].to_pylist())


def test_cost_ratios_beat_flat_rate_baseline_without_data_leakage(spark, sample_dir):
    star = open_star(spark, sample_dir)
    cutoff = date(2025, 1, 1)
    result_df = costs.predict_cost_ratios(star, cutoff)
    error, baseline_error = result_df.selectExpr(
        "avg(abs(predicted_ratio - actual_ratio))", "avg(abs(0.45 - actual_ratio))"
    ).first()
    assert error <= 0.6 * baseline_error
    masked_cost = F.expr("if(date_key < 20250101, cost_amount, 0)")
    masked_df = star.lines().withColumn("cost_amount", masked_cost)
    masked_result_df = costs.predict_cost_ratios(
        star.with_tables(fact_sales=masked_df), cutoff
    )
    assert_same_table(
        masked_result_df.drop("actual_ratio").toArrow(),
        result_df.drop("actual_ratio").toArrow(),
    )


def test_cost_ratio_falls_back_to_flat_rate_without_training_data(odd):
    star = Star(odd).with_tables(
        fact_sales=odd["fact_sales"].where("date_key > 20250101")
    )
    result_df = costs.predict_cost_ratios(star, date(2025, 1, 1))
    assert collect_tuples(result_df.select("predicted_ratio").distinct()) == [(0.45,)]


def test_segments_are_predicted_for_held_out_and_unlabelled_customers(spark, data_dir):
    actual = estimates.fill_missing_segment(spark, data_dir).toArrow()
    expected = run_sql(
        f"""SELECT customer_key, segment,
            coalesce(segment IN {segments.SEGMENTS}, false) AS is_held_out
        FROM dim_customer WHERE NOT is_held_out OR customer_key % 5 = 0""",
        data_dir,
    )
    assert_same_table(actual.drop_columns("predicted_segment"), expected)
    assert set(actual["predicted_segment"].to_pylist()) <= set(segments.SEGMENTS)


def test_predicted_segments_beat_majority_class_without_data_leakage(spark, sample_dir):
    star = open_star(spark, sample_dir)
    result_df = segments.predict_segments(star)
    training_rows = [
        row for row in read_rows(sample_dir, "dim_customer") if row["customer_key"] % 5
    ]
    [(majority_class, _)] = Counter(
        row["segment"] for row in training_rows
    ).most_common(1)
    held_out = result_df.where("is_held_out").toPandas()
    accuracy = (held_out.segment == held_out.predicted_segment).mean()
    assert accuracy >= (held_out.segment == majority_class).mean() + 0.10
    masked_segment = F.expr("if(customer_key % 5 = 0, NULL, segment)")
    masked_star = star.with_tables(
        dim_customer=star.tables["dim_customer"].withColumn("segment", masked_segment)
    )
    columns = ["customer_key", "predicted_segment"]
    assert collect_multiset(
        segments.predict_segments(masked_star).select(columns)
    ) == collect_multiset(result_df.select(columns))


def test_segment_accuracy_is_invariant_to_quantity_scale(spark, sample_dir):
    def compute_accuracy(scale_factor: int) -> float:
        star = open_star(spark, sample_dir)
        scaled_df = star.lines().withColumn(
            "quantity", F.col("quantity") * scale_factor
        )
        result_df = segments.predict_segments(
            star.with_tables(fact_sales=scaled_df)
        ).where("is_held_out")
        return result_df.selectExpr("avg(int(segment = predicted_segment))").first()[0]

    assert compute_accuracy(25) == pytest.approx(compute_accuracy(1), abs=0.02)
