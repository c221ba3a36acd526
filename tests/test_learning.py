"""Test that the models beat their baselines on holdout cycles, avoid data leakage, and handle sparse data."""

from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from tests.books import Book, make_account_id, build_valid_book
from tests.support import to_multiset, connect_duckdb, settings
from tieout.learning.anomalies import unit_anomaly_scores
from tieout.learning.causes import learn_exception_cause
from tieout.learning.forecast import forecast_account_charges
from tieout.learning.risk import learn_review_risk
from tieout.learning.segments import account_behaviour_segments
from tieout.model import CUST_CHARGES, REMITS
from tieout.sources.warehouse import Warehouse

ALTERNATE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
HOLDOUT_BATCH_IDS = ("B0021", "B0022", "B0023", "B0024")


@pytest.fixture(scope="module")
def tampered_source(data_dir, tmp_path_factory):
    """Return a copy of the sample data with holdout labels and targets overwritten, to detect data leakage."""
    book = Book.read(data_dir / "sf0.01")
    for scenario_row in book.tables["scenarios"]:
        if scenario_row["batch_id"] in HOLDOUT_BATCH_IDS:
            scenario_row["scenario"] = "made up"
    for feed in (CUST_CHARGES, REMITS):
        for row in book.tables[feed.name]:
            if row["batch_id"] == HOLDOUT_BATCH_IDS[-1] and row[feed.money] is not None:
                row[feed.money] = 1.0
    return book.write(tmp_path_factory.mktemp("tampered"))


def test_exception_cause_classifier(spark, medium_source, tampered_source, dest):
    predictions = {
        row.recon_id: row
        for row in learn_exception_cause(spark, medium_source, dest).collect()
    }
    labels_sql = "SELECT DISTINCT account_id || '|' || batch_id, scenario FROM scenarios WHERE scenario IS NOT NULL"
    is_correct = [
        predictions[recon_id].predicted_scenario == label
        for recon_id, label in connect_duckdb(medium_source)
        .execute(labels_sql)
        .fetchall()
        if recon_id in predictions and predictions[recon_id].held_out
    ]
    assert np.mean(is_correct) > 0.8
    assert all(
        0 < row.confidence <= 1 and row.held_out == recon_id.endswith(HOLDOUT_BATCH_IDS)
        for recon_id, row in predictions.items()
    )
    report = Warehouse(spark, dest).read("cause_accuracy").collect()
    assert sum(row.examples * row.accuracy for row in report) == pytest.approx(
        sum(is_correct)
    )

    with settings(spark, ALTERNATE_CLUSTER_CONF):
        rerun_df = learn_exception_cause(spark, tampered_source).filter("NOT held_out")
        assert to_multiset(rerun_df) == to_multiset(
            row for row in predictions.values() if not row.held_out
        )


def test_review_risk(spark, medium_source, tampered_source, dest):
    scored = learn_review_risk(spark, medium_source, dest).collect()
    assert {row.batch_id for row in scored} == set(HOLDOUT_BATCH_IDS)
    positive_scores, negative_scores = (
        np.array([row.risk for row in scored if row.needed_review == label])
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc > 0.6
    assert Warehouse(spark, dest).read(
        "risk_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)

    with settings(spark, ALTERNATE_CLUSTER_CONF):
        rerun_df = learn_review_risk(spark, tampered_source).select("recon_id", "risk")
        assert to_multiset(rerun_df) == to_multiset(
            (row.recon_id, row.risk) for row in scored
        )


def test_charge_forecast(spark, medium_source, tampered_source, dest):
    forecasts = forecast_account_charges(spark, medium_source, dest).collect()
    with_history = [row for row in forecasts if row.previous_amount is not None]
    model_error = median(
        abs(row.expected_amount - float(row.actual_amount)) for row in with_history
    )
    assert model_error < 0.9 * float(
        median(abs(row.previous_amount - row.actual_amount) for row in with_history)
    )
    assert len(with_history) < len(forecasts) and all(
        0 < row.expected_amount < 1e10 for row in forecasts
    )
    report = Warehouse(spark, dest).read("charge_forecast_errors").first()
    assert report.model_error == pytest.approx(model_error, rel=0.05)

    with settings(spark, ALTERNATE_CLUSTER_CONF):
        rerun_df = forecast_account_charges(spark, tampered_source).select(
            "account_id", "expected_amount"
        )
        assert to_multiset(rerun_df) == to_multiset(
            (row.account_id, row.expected_amount) for row in forecasts
        )


def test_account_segmentation(spark, medium_source, dest):
    def compute_inertia(points) -> float:
        return float(np.var(points, axis=0).sum() * len(points))

    accounts = account_behaviour_segments(spark, medium_source, dest).collect()
    clusters = defaultdict(list)
    for row in accounts:
        clusters[row.segment].append(row[2:5])
    assert clusters.keys() == set(range(5))
    assert sum(len(set(points)) for points in clusters.values()) == len(
        {row[2:5] for row in accounts}
    )
    assert sum(map(compute_inertia, clusters.values())) < 0.42 * compute_inertia(
        [row[2:5] for row in accounts]
    )
    for centroid in Warehouse(spark, dest).read("behaviour_segments").collect():
        assert centroid[1:] == pytest.approx(
            (
                len(clusters[centroid.segment]),
                *np.mean(clusters[centroid.segment], axis=0),
            )
        )

    with settings(spark, ALTERNATE_CLUSTER_CONF):
        assert to_multiset(
            account_behaviour_segments(spark, medium_source)
        ) == to_multiset(accounts)


def test_injected_anomaly_ranks_first_in_its_cycle(spark, data_dir, tmp_path):
    book = Book.read(data_dir / "sf0.001")
    book.enrol(9000)
    for cycle_number in range(1, 10):
        book.unit(9000, [100], [60, 40], cycle=f"B000{cycle_number}")
    book.unit(9000, [250_100, -250_000], [60, 40], cycle="B0010")

    ranked = (
        unit_anomaly_scores(spark, book.write(tmp_path))
        .filter("batch_id = 'B0010'")
        .orderBy("place")
        .collect()
    )
    assert (ranked[0].account_id, ranked[0].main_signal) == (
        make_account_id(9000),
        "reversals",
    )
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    book = Book()
    book.unit(1, [10], [10])
    book.row("scenarios", make_account_id(1), "B0001", "none", None)
    source = book.write(tmp_path)
    assert learn_exception_cause(spark, source).first()[1:] == (True, None, None)
    assert learn_review_risk(spark, source).first()[2:] == (False, 0.5)
    assert forecast_account_charges(spark, source).first()[2:] == (10, None, 0.0)


def test_models_handle_constant_training_data(spark, tmp_path):
    book = Book()
    for cycle_number in range(1, 6):
        book.unit(1, [10], [10], cycle=f"B000{cycle_number}")
    book.row("scenarios", make_account_id(1), "B0001", "none", None)
    source = book.write(tmp_path)
    assert {row[2:] for row in learn_exception_cause(spark, source).collect()} == {
        ("none", 1.0)
    }
    assert {row.risk for row in learn_review_risk(spark, source).collect()} == {0.0}
    assert forecast_account_charges(spark, source).first().expected_amount == 10


def test_fewer_points_than_segments(spark, tmp_path):
    segments_df = account_behaviour_segments(spark, build_valid_book().write(tmp_path))
    assert sorted(row.segment for row in segments_df.collect()) == [0, 1, 2]
