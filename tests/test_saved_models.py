"""Training, saved bundles, batch scoring and restarts, with a model of a few rounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from transferwatch.operators.features import build_features
from transferwatch.operators.model import encode_training, fit_encoding
from transferwatch.plans import  replay, training
from transferwatch.sources import store
from transferwatch.sources.tables import load_p2p_log, load_trans_log
from transferwatch.sources.workspace import workspace_path
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, sf01):
    report, bundle = training.train_fraud_model(spark, sf01, rounds=2)
    return report.collect(), bundle


def test_a_missing_model_or_threshold_is_an_error(spark, tmp_path):
    with pytest.raises(store.MissingArtifactError):
        store.load_bundle(spark, f"{tmp_path}/none")
    store.write_records(spark, f"{tmp_path}/half/manifest", [{"encoded_columns": []}])
    with pytest.raises(store.MissingArtifactError):
        training.saved_bundle(spark, f"{tmp_path}/half")


def test_unreadable_records_are_no_missing_records(spark, tmp_path):
    assert store.read_records(spark, f"{tmp_path}/none") == []
    with pytest.raises(Exception):
        store.read_records(spark, "nosuchscheme://records")


def test_a_saved_model_gives_the_report_of_its_training(spark, sf01, trained):
    report, bundle = trained
    again = training.evaluate_saved_model_job(spark, sf01, bundle.path)
    assert_same_rows(again, again.columns, [tuple(r[c] for c in again.columns) for r in report])
    threshold = training.select_model_threshold_job(spark, sf01, bundle.path).first()
    assert threshold.recall >= 0.7 and threshold.threshold == pytest.approx(bundle.threshold)


def test_the_threshold_is_chosen_on_stored_scores(spark, sf01, trained, monkeypatch):
    read = []
    monkeypatch.setattr(training, "choose_threshold", lambda scores: read.extend(scores.inputFiles()) or (0.5, 1.0, 1.0))
    training.select_model_threshold_job(spark, sf01, trained[1].path)
    assert read and all("/models/validation/" in file for file in read)


def test_ranges_of_time_are_found_once_for_all_categories(spark, monkeypatch):
    train = spark.sql("select timestamp_ntz'2024-01-01' + make_dt_interval(id) EventTime, id % 2 UserID, id RecipientID, 'USD' Currency, 1 label from range(4)")
    find, found = type(train).approxQuantile, []
    monkeypatch.setattr(type(train), "approxQuantile", lambda df, *args: found.append(df) or find(df, *args))
    encoded = encode_training(train, fit_encoding(train, "label"), "label")
    assert encoded.count() == 4 and len(found) == 1


def test_equal_rows_give_equal_models(spark, sf01, trained):
    _, first = trained
    table = store.load_feature_table(spark, training.feature_table_dir(spark, sf01))
    second = training.train_bundle(spark, table.repartition(7, "EventTime"), workspace_path(spark, "models", "test"), rounds=2)
    scores = [training.test_scores(spark, sf01, b).groupBy("row_idx").agg(F.max("fraud_score").alias("s")) for b in (first, second)]
    assert scores[0].join(scores[1].withColumnRenamed("s", "t"), "row_idx").filter("abs(s - t) > 1e-9").isEmpty()


def test_a_day_without_history_is_an_error(spark, sf01, trained):
    p2p, trans = load_p2p_log(spark, sf01), load_trans_log(spark, sf01)
    with pytest.raises(replay.NoHistoryError):
        replay.replay_days(p2p, p2p, trans, trained[1])
