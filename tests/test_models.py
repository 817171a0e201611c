"""Each model must outperform a naive baseline on held-out data and handle dirty or missing input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from tests.odd_data import write_dirty_data_folder
from tests.support import (
    Sale,
    after,
    assert_tables_equal,
    bag,
    raw,
    table,
    collect_tuples,
    write_data_folder,
)
from tillsift.models.anomalies import transaction_anomaly_scores
from tillsift.models.lateness import predict_lateness
from tillsift.models.prices import fit_price_model
from tillsift.models.segments import (
    FEATURE_COLUMNS,
    segment_stores,
    compute_store_fault_rates,
)
from tillsift.models.volume import backtest_volumes
from tillsift.operators.prices import priced_sales
from tillsift.operators.silver import build_silver
from tillsift.queries import models
from tillsift.queries.silver import read_silver
from tillsift.sources.datasets import read_bronze


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def create_stores_df(spark, *store_ids):
    return table(spark, "stores", [(store_id, None, None) for store_id in store_ids])


def test_lateness_model_beats_per_store_rate_baseline(spark, data_dir):
    labeled_df = read_silver(spark, data_dir).filter("is_late IS NOT NULL")
    rows = [
        row
        for row in collect_tuples(labeled_df, "transaction_id", "store_id", "is_late")
        if row[0] and row[0].strip()
    ]
    train_rows = [
        (store, is_late) for key, store, is_late in rows if key[-1] not in "012"
    ]
    test_rows = [row for row in rows if row[0][-1] in "012"]
    store_rates = {
        store: fmean(flags) for store, flags in group_pairs(train_rows).items()
    }
    global_rate = fmean(is_late for _, is_late in train_rows)

    predictions = dict(
        collect_tuples(
            models.late_arrival_model(spark, data_dir),
            "transaction_id",
            "late_probability",
        )
    )
    assert predictions.keys() == {key for key, _, _ in test_rows}
    mse = fmean((predictions[key] - is_late) ** 2 for key, _, is_late in test_rows)
    assert mse < 0.9 * fmean(
        (store_rates.get(store, global_rate) - is_late) ** 2
        for _, store, is_late in test_rows
    )


def test_lateness_model_learns_outage_without_label_leakage(spark):
    def make_sale(key, store, day, is_late):
        return Sale(
            key,
            store,
            sold=after(days=day),
            ingested=after(days=day, hours=5 * is_late),
        )

    train_sales = [
        make_sale(f"{i}", f"s{i % 3}", i % 4, i % 12 == 0) for i in range(600)
    ]

    def predict(late):
        test_sales = [
            make_sale("outage", "s0", 0, late),
            make_sale("usual", "s0", 1, late),
            make_sale("unseen", None, 99, late),
        ]
        scored_df = predict_lateness(
            build_silver(raw(spark, train_sales)), build_silver(raw(spark, test_sales))
        )
        return dict(collect_tuples(scored_df, "transaction_id", "late_probability"))

    predictions = predict(late=True)
    assert predictions == pytest.approx(predict(late=False))
    assert predictions["outage"] > 0.9 and predictions["usual"] < 0.05
    assert predictions["unseen"] == pytest.approx(1 / 12, abs=0.02)


def test_lateness_model_does_not_overfit_random_labels(spark):
    rng = Random(12)
    sale_times = [after(hours=rng.randrange(500)) for _ in range(6000)]
    sales = [
        Sale(
            str(i),
            f"s{i % 20}",
            sold=sale_time,
            ingested=sale_time + timedelta(hours=5 * (rng.random() < 0.2)),
        )
        for i, sale_time in enumerate(sale_times)
    ]
    scored_df = predict_lateness(
        build_silver(raw(spark, sales[:4000])), build_silver(raw(spark, sales[4000:]))
    )
    rows = collect_tuples(scored_df, "is_late", "late_probability")
    mse = fmean((is_late - predicted) ** 2 for is_late, predicted in rows)
    assert mse < 1.02 * fmean((is_late - 0.2) ** 2 for is_late, _ in rows)


def test_price_model_beats_per_product_median_baseline(spark, data_dir):
    train_rows = collect_tuples(
        priced_sales(read_silver(spark, data_dir)), "product_id", "unit_price"
    )
    medians = {
        product: median(prices) for product, prices in group_pairs(train_rows).items()
    }
    global_median = median(price for _, price in train_rows)
    rows = collect_tuples(
        models.unit_price_model(spark, data_dir).dropna(),
        "product_id",
        "unit_price",
        "predicted_price",
    )
    log_mae = fmean(abs(math.log(predicted / price)) for _, price, predicted in rows)
    assert len(rows) > 200
    assert log_mae < 0.9 * fmean(
        abs(math.log(medians.get(product, global_median) / price))
        for product, price, _ in rows
    )


def test_price_model_is_robust_to_promotions_and_stale_list_prices(spark):
    base_prices = {"A": 10, "B": 200, "C": 40, "stale": 50}
    markups = {"north": 1, "south": 1.1}
    train_sales = [
        Sale(
            f"{store}{product}{week}",
            store,
            product,
            "1",
            str(price * markup * (0.7 if week == 2 else 1)),
            sale_time,
        )
        for week, sale_time in enumerate(
            after(weeks=-weeks_ago) for weeks_ago in range(6)
        )
        for product, price in base_prices.items()
        for store, markup in markups.items()
    ]
    list_prices = base_prices | {"stale": 5, "never sold": 30}
    products_df = table(
        spark,
        "products",
        [(product, None, None, float(price)) for product, price in list_prices.items()],
    )
    model = fit_price_model(
        build_silver(raw(spark, [*train_sales, Sale("odd", price="inf")])), products_df
    )
    expected = {
        ("south", "A"): 11,
        ("north", "stale"): 50,
        ("south", "never sold"): 33,
        (None, "B"): 200,
    }
    test_df = raw(spark, [Sale("new", store, product) for store, product in expected])
    predictions = collect_tuples(
        model.predict(test_df), "store_id", "product_id", "predicted_price"
    )
    assert {row[:2]: row[2] for row in predictions} == pytest.approx(expected)


def test_volume_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    arrivals = collect_tuples(
        read_bronze(spark, data_dir).dropna(subset="ingestion_time"),
        "store_id",
        "ingestion_time",
    )
    volumes = Counter(
        (store, ingestion_time.date()) for store, ingestion_time in arrivals
    )
    rows = collect_tuples(models.store_volume_forecast(spark, data_dir))
    assert all(actual == volumes[store, day] for store, day, actual, _ in rows)
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error < 0.9 * sum(
        abs(volumes[store, day - timedelta(weeks=1)] - actual)
        for store, day, actual, _ in rows
    )


def test_volume_forecast_captures_weekly_seasonality_and_trend_but_ignores_spikes(
    spark,
):
    def expected_volume(day):
        return 2 ** (day // 7) * (1 + day % 7)

    volumes = {day: expected_volume(day) for day in range(28)} | {9: 500, 34: 1}
    sales = [
        Sale("a", ingested=after(days=day))
        for day, count in volumes.items()
        for _ in range(count)
    ]
    sales += [Sale("b", ingested=None), Sale("c", "unlisted")]
    forecast_df = backtest_volumes(
        raw(spark, sales), create_stores_df(spark, "north", "no history")
    )
    assert bag(forecast_df, "store_id", "ingestion_date", "forecast_rows") == bag(
        (store, after(days=day).date(), share * expected_volume(day))
        for store, share in (("north", 1), ("no history", 0))
        for day in range(28, 35)
    )


def test_store_fault_rates_count_duplicates_and_null_ids(spark):
    sales = [
        Sale("a"),
        Sale("a", ingested=after(hours=3)),
        Sale(None),
        Sale("b", price="0"),
        Sale("c", "unlisted"),
    ]
    assert collect_tuples(
        compute_store_fault_rates(
            raw(spark, sales), create_stores_df(spark, "north", "idle")
        )
    ) == [("north", 0.25, 0.5, 0.5)]


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).random((61, 3)) ** 3,
        np.array([[0.1, 0, 0]] * 20 + [[0.1, 0.2, 0], [0.1, 0.21, 0], [0.1, 0.22, 0]]),
        np.array([[0.1, 0.7, 0.3]] * 7 + [[0.2, 0, 0]] * 3),
        np.array([[0.0, 0.0, 1.0]]),
    ],
    ids=["scattered", "four distinct", "two distinct", "one store"],
)
def test_segments_converge_and_are_no_worse_than_quartile_baseline(spark, points):
    rows = [(f"{i:03}", *point) for i, point in enumerate(points.tolist())]
    features_df = spark.createDataFrame(rows, ["store_id", *FEATURE_COLUMNS])
    labels = np.array(
        [
            segment
            for _, segment in sorted(
                collect_tuples(segment_stores(features_df), "store_id", "segment")
            )
        ]
    )
    segment_ids = sorted(set(labels))
    assert segment_ids == list(range(1, 1 + min(4, len(np.unique(points, axis=0)))))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels - 1]
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
    quartiles = np.array_split(
        points[np.argsort(points[:, 0], kind="stable")], min(4, len(points))
    )
    assert (assigned_distances**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    ) + 1e-12


def test_anomaly_scores_rank_rare_feature_values_and_combinations_first(spark):
    def make_sale(key, hour, delay, **fields):
        return Sale(
            key,
            sold=after(hours=hour),
            ingested=after(hours=hour, minutes=delay),
            **fields,
        )

    rng = Random(10)
    inliers = [
        make_sale(str(i), *rng.choice([(0, 10), (8, 200)]), quantity=rng.choice("123"))
        for i in range(2000)
    ]
    outliers = [
        make_sale("slipped point", 0, 10, price="1000.0"),
        make_sale("infinite", 0, 10, price="inf", product="new"),
        make_sale("not a number", 0, 10, price="nan"),
        make_sale("bulk", 0, 10, quantity=str(2**62)),
        make_sale("at night", -9, 10),
        make_sale("slow at noon", 0, 200),
        Sale("never ingested", ingested=None),
    ]
    silver_df = build_silver(
        raw(spark, [*inliers, *outliers, Sale("invalid", quantity="0")])
    )
    rows = transaction_anomaly_scores(silver_df, table(spark, "products", [])).collect()
    rows_by_id = {row.transaction_id: row for row in rows}

    assert len(rows_by_id) == len(inliers) + len(outliers)
    assert {
        key for key, row in rows_by_id.items() if row.anomaly_rank <= len(outliers)
    } == {sale.id for sale in outliers}
    assert [
        rows_by_id[key].rarest_trait for key in ("slipped point", "bulk", "at night")
    ] == ["price", "quantity", "hour"]
    scores = sorted((row.anomaly_score for row in rows_by_id.values()), reverse=True)
    assert all(
        row.anomaly_rank == scores.index(row.anomaly_score) + 1
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (models.late_arrival_model, "late_probability BETWEEN 0 AND 1"),
        (
            models.unit_price_model,
            "predicted_price > 0 AND predicted_price < double('inf')",
        ),
        (
            models.store_volume_forecast,
            "forecast_rows >= 0 AND forecast_rows < double('inf')",
        ),
        (models.store_quality_segments, "segment BETWEEN 1 AND 4"),
        (
            models.transaction_anomaly_scores,
            "anomaly_score < double('inf') AND anomaly_rank >= 1",
        ),
    ],
)
def test_models_return_valid_values_for_dirty_input_and_no_rows_for_empty_input(
    spark, tmp_path_factory, query, sound
):
    assert set(
        collect_tuples(
            query(
                spark, write_dirty_data_folder(tmp_path_factory.mktemp("odd"))
            ).selectExpr(sound)
        )
    ) == {(True,)}
    assert not collect_tuples(
        query(spark, write_data_folder(tmp_path_factory.mktemp("empty")))
    )


@pytest.mark.parametrize(
    "query",
    [
        models.late_arrival_model,
        models.unit_price_model,
        models.store_quality_segments,
        models.transaction_anomaly_scores,
    ],
)
def test_model_results_are_unchanged_by_skew_handling(
    spark, strained_spark, tmp_path, query
):
    dirty_data_dir = write_dirty_data_folder(tmp_path)
    assert_tables_equal(
        query(strained_spark, dirty_data_dir).toArrow(),
        query(spark, dirty_data_dir).toArrow(),
    )


def test_volume_forecast_uses_history_before_long_gap(spark):
    sales = [
        Sale("a", ingested=after(days=day))
        for day in [*range(70), 119]
        for _ in range(10)
    ]
    assert bag(
        backtest_volumes(raw(spark, sales), create_stores_df(spark, "north")),
        "forecast_rows",
    ) == bag([(10,)] * 7)


def test_more_extreme_outliers_rank_higher(spark):
    outlier_groups = [
        [Sale(f"price {price}", price=price) for price in ("1000000", "160", "12")],
        [
            Sale(f"quantity {units}", quantity=units)
            for units in ("1000000000", "1024", "4")
        ],
        [Sale(f"delay {days}", ingested=after(days=days)) for days in (9000, 100, 1)],
    ]
    # Outliers with identical values must not mask each other.
    repeated_outliers = [
        outlier_groups[0][0]._replace(id=f"alike {i}") for i in range(5)
    ]
    silver_df = build_silver(
        raw(
            spark,
            [
                *map(Sale, map(str, range(2000))),
                *sum(outlier_groups, repeated_outliers),
            ],
        )
    )
    scores_df = transaction_anomaly_scores(silver_df, table(spark, "products", []))
    ranks = dict(collect_tuples(scores_df, "transaction_id", "anomaly_rank"))
    for extreme, moderate, mild in outlier_groups:
        assert ranks[extreme.id] < ranks[moderate.id] < ranks[mild.id] < ranks["0"]
