"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from ordertrail import Campaign
from ordertrail.models.buyers import segment_buyers
from ordertrail.models.forecast import forecast_orders
from ordertrail.models.fraud import site_fraud_scores
from ordertrail.models.propensity import (
    install_features,
    score_installs,
    with_converted,
)
from ordertrail.models.training import with_score
from ordertrail.queries import models
from ordertrail.queries.plain_sql import statement
from tests.comparison import assert_matches_sql, collect_column, records
from tests.rows import (
    INSTALL_TIME,
    make_campaign,
    make_event,
    make_install,
    make_billing_line,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (models.install_conversion_model, "converted", 0.65),
        (models.billing_approval_model, "approved", 0.65),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_test_split(
    spark, large_dir, query, label, least_area
):
    test_pdf = query(spark, large_dir).where("split = 'test'").toArrow().to_pandas()
    assert area_under_curve(test_pdf.score, test_pdf[label]) >= least_area
    assert test_pdf.score.mean() == pytest.approx(test_pdf[label].mean(), abs=0.04)


def test_early_value_model_predicts_revenue_rank_and_total_on_test_split(
    spark, large_dir
):
    test_pdf = (
        models.early_value_model(spark, large_dir)
        .where("split = 'test'")
        .toArrow()
        .to_pandas()
    )
    actual = test_pdf.revenue_60d.astype(float)
    assert test_pdf.predicted_60d.rank().corr(actual.rank()) >= 0.6
    assert test_pdf.predicted_60d.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_segments_have_low_variance_and_assign_buyers_to_nearest_centroid(
    spark, sample_dir
):
    buyers_pdf = models.buyer_segments(spark, sample_dir).toArrow().to_pandas()
    revenue = buyers_pdf.revenue.astype(float).clip(lower=0)
    features = np.c_[
        buyers_pdf.recency_days, np.log(buyers_pdf.approved_orders), np.log1p(revenue)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    assert ((features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_buyers_with_identical_features_share_one_segment(spark):
    events = [make_event("ABR1"), make_event("ABR2", user_id="u2")]
    campaign = make_campaign(
        spark,
        events=events,
        billing=[make_billing_line("ABR1"), make_billing_line("ABR2")],
    )
    assert collect_column(
        segment_buyers(campaign.conversions, date(2026, 7, 1)), "segment"
    ) == [0, 0]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    forecast = records(models.daily_order_forecast(spark, large_dir))
    orders_df = Campaign.from_folder(spark, large_dir).orders
    daily_df = orders_df.groupBy("site_id", orders_df.event_time.cast("date")).count()
    daily_counts = {(site, day): count for site, day, count in daily_df.collect()}

    def predict_seasonal_naive(row: dict) -> int:
        day_offset = (row["order_day"] - date(2026, 6, 17)).days % 7
        return daily_counts.get((row["site_id"], date(2026, 6, 10 + day_offset)), 0)

    actual = np.array(
        [daily_counts.get((row["site_id"], row["order_day"]), 0) for row in forecast]
    )
    predicted = np.array([row["forecast_orders"] for row in forecast])
    assert [row["actual_orders"] for row in forecast] == actual.tolist()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)
    baseline = np.array([predict_seasonal_naive(row) for row in forecast])
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


# Model -> (prediction column, its upper bound, reference SQL for all other columns).
MODEL_CASES = {
    models.install_conversion_model: (
        "score",
        1,
        f"""SELECT user_id, install_time, if(install_time < '2026-05-01', 'train', 'test') AS split,
                   converted
            FROM ({statement("converted_installs")})""",
    ),
    models.billing_approval_model: (
        "score",
        1,
        f"""SELECT af_order_id, event_time, if(event_time < '2026-05-01', 'train', 'test') AS split,
                   is_approved AS approved
            FROM ({statement("conversions")}) WHERE is_valid""",
    ),
    models.early_value_model: (
        "predicted_60d",
        1e12,
        f"""SELECT user_id, first_time,
                   CASE WHEN first_time < '2026-03-01' THEN 'train'
                        WHEN first_time < '2026-05-01' THEN 'test' ELSE 'open' END AS split,
                   ifnull(sum(event_revenue) FILTER (event_time < first_time + INTERVAL 7 DAYS), 0)
                       AS revenue_7d,
                   ifnull(sum(event_revenue) FILTER (event_time < first_time + INTERVAL 60 DAYS), 0)
                       AS revenue_60d
            FROM (SELECT *, min(event_time) OVER (PARTITION BY user_id) AS first_time
                  FROM ({statement("first_sends")}) WHERE is_valid AND user_id IS NOT NULL)
            GROUP BY user_id, first_time""",
    ),
    models.buyer_segments: (
        "segment",
        4,
        f"""SELECT user_id, (DATE '2026-07-01' - last_time::DATE)::INT AS recency_days,
                   approved_orders,
                   revenue
            FROM ({statement("buyer_value_summary")})""",
    ),
    models.daily_order_forecast: (
        "forecast_orders",
        1e3,
        f"""SELECT site_id, day::DATE AS order_day,
                   count(*) FILTER (event_time::DATE = day) AS actual_orders
            FROM ({statement("first_sends")}),
                 range(DATE '2026-06-17', DATE '2026-07-01', INTERVAL 1 DAY) AS days(day)
            WHERE site_id IS NOT NULL GROUP BY ALL HAVING min(event_time) < '2026-06-17'""",
    ),
}


@pytest.mark.parametrize("query", MODEL_CASES)
@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_predictions_are_in_range_for_every_row(spark, data_dir, query):
    prediction_col, upper_bound, sql = MODEL_CASES[query]
    result_df = query(spark, data_dir)
    assert all(
        0 <= value <= upper_bound for value in collect_column(result_df, prediction_col)
    )
    assert_matches_sql(result_df.drop(prediction_col), sql, data_dir)


def test_scores_match_saved_model_and_ignore_test_labels(spark, tmp_path):
    holdout_time = datetime(2026, 6, 1)
    installs = [make_install(), make_install(user_id="u2", site_id="site2")]
    installs.append(
        {"user_id": "u3", "install_time": holdout_time, "site_id": "unseen"}
    )
    scores = []
    for name, test_events in {
        "idle": [],
        "busy": [make_event("ABR3", holdout_time, user_id="u3")],
    }.items():
        campaign = make_campaign(spark, installs, [make_event(), *test_events])
        model_path = str(tmp_path / name)
        scored_df = score_installs(
            campaign.installs, campaign.raw_events, datetime(2026, 5, 1), model_path
        )
        scores.append(collect_column(scored_df.orderBy("user_id"), "score"))
        rescored_df = with_score(
            campaign.installs, install_features(), model_path
        ).orderBy("user_id")
        assert collect_column(rescored_df, "score") == scores[-1]
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0][0] > scores[0][1]


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    start = datetime(2026, 6, 17)
    history = [
        make_event(None, start - timedelta(weeks=weeks)) for weeks in range(1, 9)
    ] * 50

    def run_forecast(events: list[dict]) -> list[float]:
        orders_df = make_campaign(spark, events=events).orders
        return collect_column(
            forecast_orders(orders_df, start.date()).orderBy("order_day"),
            "forecast_orders",
        )

    history_only_forecast = run_forecast(history)
    assert history_only_forecast == pytest.approx([50, 0, 0, 0, 0, 0, 0] * 2, abs=1)
    assert (
        run_forecast(
            [*history, make_event(None, start), make_event(None, start, site_id="new")]
        )
        == history_only_forecast
    )


def test_fraudulent_sites_rank_first_with_no_false_positives(spark):
    rng = Random(9)
    install_delays = {"injector": timedelta(seconds=2), "flooder": timedelta(days=4)}
    install_counts = {f"honest{i}": 80 for i in range(25)} | {"tiny": 1}
    installs, events, billing = [], [], []
    for site, install_count in (
        install_counts | dict.fromkeys([*install_delays, "defaulter"], 80)
    ).items():
        for i in range(install_count):
            user = f"{site}-{i}"
            install_delay = install_delays.get(
                site, timedelta(seconds=rng.lognormvariate(6, 2))
            )
            touch_time = INSTALL_TIME - install_delay
            installs.append(
                make_install(
                    user_id=user, site_id=site, attributed_touch_time=touch_time
                )
            )
            if rng.random() < 0.5:
                events.append(make_event(f"ABR{user}", user_id=user, site_id=site))
                if site != "defaulter" and rng.random() < 0.7:
                    billing.append(make_billing_line(f"ABR{user}"))
    campaign = make_campaign(spark, installs, events, billing)
    labeled_installs_df = with_converted(campaign.installs, campaign.raw_events)
    ranking = records(
        site_fraud_scores(labeled_installs_df, campaign.conversions).orderBy(
            "suspicion_rank"
        )
    )
    assert {row["site_id"]: row["main_signal"] for row in ranking[:3]} == {
        "injector": "click_injection",
        "flooder": "click_flooding",
        "defaulter": "unpaid_orders",
    }
    assert [row["is_suspect"] for row in ranking] == [True] * 3 + [False] * 26


@pytest.mark.parametrize(
    ("data_dir", "sites"), [("awkward", 5), ("empty", 0)], indirect=["data_dir"]
)
def test_fraud_score_is_finite_for_every_site(spark, data_dir, sites):
    scores = collect_column(models.site_fraud_scores(spark, data_dir), "suspicion")
    assert len(scores) == sites and np.isfinite(scores).all()
