"""Test that forecasts beat their baselines on held-out days without leaking future data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, timestamp_seconds, unix_seconds

from gantryflow.models import gate_flow, travel_time
from gantryflow.operators.passages import passages
from gantryflow.plans.inputs import load_passages, load_segments, load_sightings
from gantryflow.plans.inputs_sql import PASSAGES_CTE, READS_CTE, SEEN_CTE
from tests.builders import DAY_S, at, make_trip_sightings, make_sighting
from tests.compare import to_pandas, sql_to_pandas, collect_sorted_tuples

PASSAGE_KEY = ["plate", "entry_gate", "entered_at"]


def test_travel_time_forecast_beats_the_segment_median(spark, recorded_dir, tmp_path):
    all_passages = sql_to_pandas(
        f"WITH {SEEN_CTE}, {PASSAGES_CTE} FROM passages", recorded_dir
    )
    cutoff = all_passages.entered_at.max().normalize() - pd.Timedelta(days=2)
    training = all_passages[all_passages.exited_at < cutoff]
    held_out = all_passages[all_passages.entered_at >= cutoff]
    medians = held_out.entry_gate.map(training.groupby("entry_gate").travel_s.median())
    baseline_mae = (
        (medians.fillna(training.travel_s.median()) - held_out.travel_s).abs().mean()
    )

    backtest = travel_time.backtest_travel_times(
        load_passages(spark, recorded_dir),
        load_segments(spark, recorded_dir),
        str(tmp_path),
    )
    predictions = to_pandas(backtest.predictions)
    assert len(predictions) == len(held_out) == len(predictions.merge(held_out))
    assert np.all(np.isfinite(predictions.predicted_s) & (predictions.predicted_s > 0))
    mae = (predictions.predicted_s - predictions.travel_s).abs().mean()
    assert mae < baseline_mae
    assert collect_sorted_tuples(backtest.errors)[0] == pytest.approx(
        (mae, baseline_mae)
    )


def test_travel_time_forecast_ignores_future_sightings(spark, small_dir, tmp_path):
    sightings = load_sightings(spark, small_dir)
    segments = load_segments(spark, small_dir)
    last_day_s = (
        sightings.agg(unix_seconds(F.max("seen_at"))).first()[0] // DAY_S * DAY_S
    )
    noon = timestamp_seconds(lit(last_day_s + DAY_S // 2))
    # Compress the afternoon to half its duration to perturb the timestamps after noon.
    midpoint = noon + (col("seen_at") - noon) / 2
    compressed_seen_at = least("seen_at", midpoint + expr("INTERVAL 1 SECOND"))

    def predict_until_noon(sightings_df) -> pd.DataFrame:
        passages_df = passages(sightings_df, segments)
        backtest = travel_time.backtest_travel_times(
            passages_df, segments, str(tmp_path)
        )
        return to_pandas(backtest.predictions.where(col("entered_at") <= noon))

    joined = predict_until_noon(sightings).merge(
        predict_until_noon(sightings.withColumn("seen_at", compressed_seen_at)),
        on=PASSAGE_KEY,
    )
    assert len(joined) > 100
    np.testing.assert_allclose(joined.predicted_s_x, joined.predicted_s_y, rtol=1e-9)


def test_travel_time_forecast_handles_unseen_segments_and_empty_training_data(
    tables, tmp_path
):
    def predict_travel_times(rows: list[tuple]) -> list:
        passages_df = passages(tables.sightings(rows), tables.segments())
        backtest = travel_time.backtest_travel_times(
            passages_df, tables.segments(), str(tmp_path)
        )
        return [
            seconds
            for (seconds,) in collect_sorted_tuples(backtest.predictions, "predicted_s")
        ]

    unseen_segment_rows = make_trip_sightings(2, 5 * DAY_S, (3, 4), 500)
    assert predict_travel_times(unseen_segment_rows) == [None]
    assert predict_travel_times(
        make_trip_sightings(1, 0, (1, 2)) + unseen_segment_rows
    ) == [pytest.approx(300)]


def test_saved_model_matches_backtest_for_vehicles_in_transit(
    spark, small_dir, tmp_path
):
    sightings = load_sightings(spark, small_dir)
    segments = load_segments(spark, small_dir)
    passages_df = passages(sightings, segments)
    backtest = to_pandas(
        travel_time.backtest_travel_times(
            passages_df, segments, str(tmp_path)
        ).predictions
    )

    cutoff = backtest.entered_at.quantile(0.5, interpolation="lower")
    past_sightings = sightings.where(unix_seconds("seen_at") <= cutoff.timestamp())
    forecast = to_pandas(
        travel_time.forecast_travel_times(
            past_sightings, segments, str(tmp_path / "model")
        )
    )
    joined = forecast.merge(backtest, on=PASSAGE_KEY)
    assert len(joined) > 0
    np.testing.assert_allclose(joined.predicted_s_x, joined.predicted_s_y, rtol=1e-9)


def test_gate_flow_forecast_beats_the_gate_mean(spark, recorded_dir, tmp_path):
    reads = sql_to_pandas(f"WITH {SEEN_CTE}, {READS_CTE} FROM reads", recorded_dir)
    training = reads[reads.seen_at < reads.seen_at.max().normalize()]
    mean_hourly_reads = training.groupby("gate").size() / (
        24 * training.seen_at.dt.date.nunique()
    )
    actual = reads.groupby(["gate", reads.seen_at.dt.floor("h")]).size()

    backtest = gate_flow.backtest_gate_flow(
        load_sightings(spark, recorded_dir), str(tmp_path)
    )
    predictions = to_pandas(backtest.predictions)
    assert (
        len(predictions)
        == len(predictions.drop_duplicates(["gate", "hour_start"]))
        == 24 * len(mean_hourly_reads)
    )
    assert all(
        row.actual_reads == actual.get(row[1:3], 0) for row in predictions.itertuples()
    )
    assert np.all(
        np.isfinite(predictions.predicted_reads) & (predictions.predicted_reads >= 0)
    )
    mse = ((predictions.predicted_reads - predictions.actual_reads) ** 2).mean()
    baseline_mse = (
        (predictions.gate.map(mean_hourly_reads) - predictions.actual_reads) ** 2
    ).mean()
    assert mse < baseline_mse
    assert collect_sorted_tuples(backtest.errors)[0] == pytest.approx(
        (mse, baseline_mse)
    )


def test_gate_flow_excludes_the_forecast_day_from_training(spark, tables, tmp_path):
    training_rows = [
        make_sighting(plate, 1, day * DAY_S + 8 * 3600)
        for day in (0, 1)
        for plate in range(6)
    ]
    expected = [
        (1, at(2 * DAY_S + hour * 3600), 6.0 * (hour == 8)) for hour in range(24)
    ]

    held_out_rows = [
        make_sighting(plate, gate, 2 * DAY_S) for plate in range(50) for gate in (1, 2)
    ]
    backtest = gate_flow.backtest_gate_flow(
        tables.sightings(training_rows + held_out_rows), str(tmp_path)
    )
    assert collect_sorted_tuples(backtest.predictions.drop("actual_reads")) == expected

    forecast = gate_flow.forecast_gate_flow(
        spark, str(tmp_path / "model"), dt.date(2024, 3, 6)
    )
    assert collect_sorted_tuples(forecast) == expected
