"""Test that models outperform simple baselines on held-out data without target leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.datasets import EDGE_CASE_TABLES, SMALL_SHOP, make_order_line, with_row_ids
from tests.support import query_duckdb, assert_same_rows, rows, write_tables
from tillbook.plans import predictions


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample):
    query = "SELECT item_id, sale_date, sum(quantity) FROM dated_sales GROUP BY ALL"
    units_sold = {
        (item, day): units for item, day, units in query_duckdb(sample, query)
    }
    last_week = {
        (item, day.weekday()): units
        for (item, day), units in units_sold.items()
        if "2024-11-27" <= str(day) <= "2024-12-03"
    }
    result = rows(predictions.demand_forecast(spark, sample))
    forecast, actual = np.array([row[2:] for row in result]).T
    baseline = np.array(
        [last_week.get((item, day.weekday()), 0) for item, day, *_ in result]
    )

    assert len(result) == 28 * len(query_duckdb(sample, "FROM menu_items"))
    assert len({row[:2] for row in result}) == len(result)
    assert list(actual) == [units_sold.get(row[:2], 0) for row in result]
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((baseline - actual) ** 2).sum()
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )


def test_lapse_prediction_meets_auc_and_calibration_thresholds(spark, sample):
    result = predictions.lapse_prediction(spark, sample)
    query = """SELECT cust_name, min(ago) FILTER (ago > 0), NOT bool_or(ago BETWEEN -29 AND 0)
               FROM (SELECT *, DATE '2024-12-02' - sale_date AS ago FROM visits)
               GROUP BY cust_name HAVING max(ago) > 0"""
    assert_same_rows(
        rows(result, "cust_name", "days_since_last", "lapsed"),
        query_duckdb(sample, query),
    )
    pdf = result.toPandas()
    assert area_under_curve(pdf["lapse_probability"], pdf["lapsed"]) >= 0.85
    assert pdf["lapse_probability"].mean() == pytest.approx(
        pdf["lapsed"].mean(), abs=0.05
    )


def test_spend_forecast_beats_previous_quarter_baseline(spark, sample):
    result = predictions.customer_value_forecast(spark, sample)
    query = """SELECT cust_name,
                      sum(if(date_trunc('quarter', sale_date) = '2024-07-01', amount, 0)),
                      sum(if(date_trunc('quarter', sale_date) = '2024-10-01', amount, 0))
               FROM dated_sales WHERE cust_name IS NOT NULL
               GROUP BY cust_name HAVING min(sale_date) < '2024-10-01'"""
    assert_same_rows(rows(result.drop("predicted_spend")), query_duckdb(sample, query))
    eval_df = result.where("cust_name != 'Guest'").drop("cust_name")
    baseline, predicted, actual = np.array(rows(eval_df), float).T
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert abs(predicted - actual).sum() <= 0.9 * abs(baseline - actual).sum()


def test_future_data_does_not_leak_into_spend_forecast(spark, awkward, tmp_path):
    def predict_spend(folder):
        forecast = predictions.customer_value_forecast(spark, folder)
        return rows(forecast, "cust_name", "predicted_spend")

    history = [
        row for row in EDGE_CASE_TABLES["order_lines"] if (row[2] or "") < "2024-10-01"
    ]
    history_dir = write_tables(tmp_path, **EDGE_CASE_TABLES | {"order_lines": history})
    assert_same_rows(predict_spend(history_dir), predict_spend(awkward))


def test_channel_imputation_meets_auc_threshold_on_held_out_orders(spark, sample):
    result = predictions.channel_imputation(spark, sample)
    query = """SELECT order_id, CASE WHEN len(marks) = 1 THEN marks[1] END AS channel
               FROM (SELECT order_id, min(sale_date) AS opened,
                            list(DISTINCT mark) FILTER (mark IN ('in', 'out')) AS marks
                     FROM lines WHERE order_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1)
               WHERE channel IS NULL OR opened >= '2024-10-01'"""
    assert_same_rows(
        rows(result, "order_id", "recorded_channel"), query_duckdb(sample, query)
    )
    eval_pdf = result.toPandas().dropna()
    assert (
        area_under_curve(
            eval_pdf["out_probability"], eval_pdf["recorded_channel"] == "out"
        )
        >= 0.68
    )


def test_clusters_are_compact_and_ordered_by_spend(spark, sample):
    result = predictions.customer_clusters(spark, sample)
    query = """SELECT cust_name, count(DISTINCT order_id), sum(amount) FROM sales
               WHERE cust_name IS NOT NULL GROUP BY cust_name"""
    assert_same_rows(
        rows(result, "cust_name", "orders", "spend"), query_duckdb(sample, query)
    )
    pdf = result.toPandas()
    features = pdf[["orders", "spend"]].astype(float)
    log_features = np.log1p(features)
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(pdf["cluster"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf["cluster"] - 1]

    assert list(centroids.index) == [1, 2, 3, 4]
    assert features["spend"].groupby(pdf["cluster"]).mean().is_monotonic_increasing
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.2 * (scaled.to_numpy() ** 2).sum()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    query = """SELECT cust_name, item_id, sale_date < '2024-10-01' FROM dated_sales
               WHERE cust_name IS NOT NULL"""
    for name, item, in_history in query_duckdb(sample, query):
        (train_items if in_history else test_items)[name].add(item)
    for name, *rec in sorted(rows(predictions.item_recommendations(spark, sample))):
        recs_by_customer[name].append(rec)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    assert recs_by_customer.keys() == train_items.keys()
    hits = baseline_hits = 0
    for name, recs in recs_by_customer.items():
        ranks, items, scores = zip(*recs)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(items) - train_items[name]) == 5
        hits += len(test_items[name] & set(items))
        baseline_hits += len(
            test_items[name]
            & set([i for i in popular if i not in train_items[name]][:5])
        )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, small_shop):
    recs = rows(
        predictions.item_recommendations(spark, small_shop), "cust_name", "item_id"
    )
    assert [item for name, item in recs if name == "Kim"] == ["M4"]


@pytest.mark.parametrize(
    ("plan", "cutoff", "columns"),
    [
        (
            predictions.demand_forecast,
            "2024-12-04",
            ["item_id", "forecast_date", "forecast_units"],
        ),
        (
            predictions.lapse_prediction,
            "2024-12-02",
            ["cust_name", "lapse_probability"],
        ),
        (predictions.item_recommendations, "2024-10-01", []),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward, tmp_path, plan, cutoff, columns
):
    history = [
        row for row in EDGE_CASE_TABLES["order_lines"] if (row[2] or "") < cutoff
    ]
    history_dir = write_tables(tmp_path, **EDGE_CASE_TABLES | {"order_lines": history})
    estimates = sorted(rows(plan(spark, awkward), *columns))
    assert estimates and estimates == sorted(rows(plan(spark, history_dir), *columns))


def test_channel_labels_of_scored_orders_do_not_leak_into_predictions(
    spark, awkward, tmp_path
):
    def predict_probabilities(folder):
        result = predictions.channel_imputation(spark, folder)
        return dict(rows(result, "order_id", "out_probability"))

    expected = predict_probabilities(awkward)
    masked_lines = [
        (*row[:6], None) if row[1] in expected else row
        for row in EDGE_CASE_TABLES["order_lines"]
    ]
    assert (
        predict_probabilities(write_tables(tmp_path, order_lines=masked_lines))
        == expected
    )
    assert all(0 <= probability <= 1 for probability in expected.values())


@pytest.mark.parametrize(
    "lines", [[], [make_order_line()], [make_order_line(name=name) for name in "ABC"]]
)
@pytest.mark.parametrize(
    "plan",
    [
        predictions.demand_forecast,
        predictions.lapse_prediction,
        predictions.customer_clusters,
        predictions.customer_value_forecast,
        predictions.item_recommendations,
        predictions.channel_imputation,
    ],
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, plan, lines):
    data_dir = write_tables(
        tmp_path, **SMALL_SHOP | {"order_lines": with_row_ids(lines)}
    )
    assert not plan(spark, data_dir).toPandas().isna().any(axis=None)
