"""Predict a vehicle's travel time through a segment at the moment it enters.

The model is a linear regression on ``slowness``: the log ratio of a passage's travel time to the
segment's median. All features are available at entry time: the segment's slowness in completed
time slots, and the vehicle's slowness on its preceding segments.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    isnull,
    lit,
    log,
    signum,
    struct,
    timestamp_seconds,
    when,
)

from gantryflow.functions.clock import (
    DAY_S,
    HOUR_S,
    SLOT_S,
    hour_of_day,
    is_weekend,
    period_index,
    seconds_between,
    utc_day,
)
from gantryflow.models.forecast import BacktestResult
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.histograms import build_histogram, weighted_median
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import passages as find_passages
from gantryflow.operators.passages import find_in_transit_plates
from gantryflow.operators.reads import with_previous_read_within
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.scratch import materialize, materialize_with_metrics

TEST_DAYS = 3
PASSAGE_COLUMNS = ("plate", *SEGMENT_KEYS, "entered_at", "travel_s")
FEATURES = (
    "recent",
    "recent_jam",
    "today",
    "this_hour",
    "pace_1",
    "pace_2",
    "pace_in_jam",
)
MODEL_SCHEMA = (
    "entry_gate bigint, usual_s double, intercept double, weights array<double>"
)

# Clipping limits. Slowness beyond the first indicates a stop or a misread; beyond the second it
# reflects road conditions rather than the vehicle's own pace.
_MAX_SLOWNESS = 1.6
_MAX_PACE = 0.35


@dataclass(frozen=True)
class TravelTimeModel:
    """Baseline travel time per segment, and the regression coefficients."""

    usual: DataFrame
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, baselines: DataFrame, training: DataFrame) -> "TravelTimeModel":
        """Fit the regression to the output of ``with_features`` in a single pass."""
        features = array_to_vector(array(*FEATURES))
        examples = training.select(features.alias("features"), "slowness")
        if examples.isEmpty():
            return cls(baselines, 0.0, [0.0] * len(FEATURES))
        fitted = LinearRegression(
            labelCol="slowness", regParam=1e-3, solver="normal"
        ).fit(examples)
        return cls(baselines, fitted.intercept, fitted.coefficients.toArray().tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TravelTimeModel":
        """Load the latest model version saved under ``path``."""
        table = BatchFolder(spark, path).read_last(MODEL_SCHEMA)
        row = table.first()
        if row is None:
            raise FileNotFoundError(f"no travel-time model is saved in {path}")
        return cls(
            table.select("entry_gate", "usual_s"), row["intercept"], row["weights"]
        )

    def save(self, path: str) -> None:
        """Save a new model version as a table with one row per segment."""
        coefficients = {"intercept": lit(self.intercept), "weights": lit(self.weights)}
        BatchFolder(self.usual.sparkSession, path).save(
            self.usual.withColumns(coefficients)
        )

    def predicted_s(self) -> Column:
        """Return the predicted travel time in seconds for rows produced by ``with_features``."""
        terms = [
            weight * col(name)
            for name, weight in zip(FEATURES, self.weights, strict=True)
        ]
        return col("usual_s") * exp(_clip(sum(terms) + self.intercept, _MAX_SLOWNESS))


def usual_times(passages: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's median travel time, or the global median if it has no passages."""
    histogram = build_histogram(passages, "entry_gate", "travel_s")
    medians = histogram.groupBy("entry_gate").agg(
        weighted_median("travel_s").alias("median_s")
    )
    global_median = histogram.agg(weighted_median("travel_s")).scalar()
    return segments.join(medians, "entry_gate", "left").select(
        "entry_gate", coalesce("median_s", global_median).alias("usual_s")
    )


def with_features(passages: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the ``usual_s`` baseline, the ``slowness`` label and the model features to passages.

    In-transit vehicles are represented by rows with null ``exited_at`` and ``travel_s``.
    """
    labeled = passages.join(broadcast_if_small(baselines), "entry_gate").withColumns(
        {
            "slowness": _clip(log(col("travel_s") / col("usual_s")), _MAX_SLOWNESS),
            "slot": period_index("entered_at", SLOT_S),
        }
    )
    traffic_features = materialize(
        _compute_traffic_features(labeled), "road-conditions"
    )
    entries = labeled.join(
        broadcast_if_small(traffic_features), ["entry_gate", "slot"]
    ).withColumns(
        {
            "pace": _clip(
                col("slowness") - col("recent_jam") - col("today"), _MAX_PACE
            ),
            "gate": col("entry_gate"),
            "seen_at": col("entered_at"),
        }
    )
    lag_columns = {
        "pace_1": ("pace", 1),
        "pace_2": ("pace", 2),
        "earlier_at": ("seen_at", 2),
    }

    def zero_if_stale(pace_column: str, time_column: str) -> Column:
        recent_pace = when(
            seconds_between(time_column, "seen_at") <= HOUR_S, col(pace_column)
        )
        return coalesce(recent_pace, lit(0.0))

    return (
        with_previous_read_within(entries, HOUR_S, lag_columns)
        .withColumn("pace_1", zero_if_stale("pace_1", "previous_at"))
        .withColumn("pace_2", zero_if_stale("pace_2", "earlier_at"))
        .withColumn("pace_in_jam", col("pace_1") * col("recent_jam"))
        .select(*passages.columns, "usual_s", "slowness", *FEATURES)
    )


def backtest_travel_times(
    passages: DataFrame, segments: DataFrame, output: str
) -> BacktestResult:
    """Backtest on the last three days, training on passages that ended before that period.

    Write the model to ``<output>/model``. Write its mean absolute error, and that of the
    segment-median baseline, to ``<output>/errors``.
    """
    passages, metrics = materialize_with_metrics(
        passages.select(*PASSAGE_COLUMNS, "exited_at"),
        "passages",
        test_start_s=(F.max(period_index("entered_at", DAY_S)) - TEST_DAYS + 1) * DAY_S,
    )
    test_start = timestamp_seconds(lit(metrics["test_start_s"]))
    is_training = col("exited_at") < test_start

    baselines = materialize(
        usual_times(passages.filter(is_training), segments), "usual-times"
    )
    examples = materialize(with_features(passages, baselines), "travel-features")
    model = TravelTimeModel.fit(baselines, examples.filter(is_training))
    model.save(f"{output}/model")

    scored = examples.filter(col("entered_at") >= test_start).withColumn(
        "predicted_s", model.predicted_s()
    )
    errors = scored.agg(
        avg(F.abs(col("predicted_s") - col("travel_s"))).alias("model_mae_s"),
        avg(F.abs(col("usual_s") - col("travel_s"))).alias("baseline_mae_s"),
    )
    return BacktestResult(
        scored.select(*PASSAGE_COLUMNS, "predicted_s"),
        BatchFolder(passages.sparkSession, f"{output}/errors").save(errors),
    )


def forecast_travel_times(
    sightings: DataFrame, segments: DataFrame, model: str
) -> DataFrame:
    """Predict travel times for in-transit vehicles using a saved model."""
    saved_model = TravelTimeModel.load(sightings.sparkSession, model)
    completed = find_passages(sightings, segments).select(*PASSAGE_COLUMNS, "exited_at")
    in_transit = find_in_transit_plates(sightings, segments)
    passages = materialize(
        completed.unionByName(in_transit, allowMissingColumns=True), "drives"
    )
    return (
        with_features(passages, saved_model.usual)
        .filter(isnull("exited_at"))
        .select(*in_transit.columns, saved_model.predicted_s().alias("predicted_s"))
    )


def _clip(value: Column, limit: float) -> Column:
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)


def _compute_traffic_features(labeled: DataFrame) -> DataFrame:
    """For each segment and entry slot, average the slowness of exits in earlier slots."""
    entry_event = struct("slot", lit(None).cast("double").alias("slowness"))
    exit_event = struct(period_index("exited_at", SLOT_S).alias("slot"), "slowness")
    slot_stats = (
        labeled.select("entry_gate", inline(array(entry_event, exit_event)))
        .groupBy("entry_gate", "slot")
        .agg(F.sum("slowness").alias("total"), count("slowness").alias("exits"))
    )

    def smoothed_mean(window: WindowSpec, pseudocount: int) -> Column:
        # Shrink towards zero slowness so that a single slow lorry is not treated as congestion.
        mean = F.sum("total").over(window) / (F.sum("exits").over(window) + pseudocount)
        return coalesce(mean, lit(0.0))

    start = timestamp_seconds(col("slot") * SLOT_S)
    segment = col("entry_gate")
    day = period_index(start, DAY_S)
    preceding = (Window.unboundedPreceding, -1)
    last_half_hour = Window.partitionBy(segment).orderBy("slot").rangeBetween(-3, -1)
    since_midnight = (
        Window.partitionBy(segment, day).orderBy("slot").rangeBetween(*preceding)
    )
    same_hour = Window.partitionBy(
        segment, is_weekend(utc_day(start)), hour_of_day(start)
    )
    return slot_stats.select(
        "entry_gate",
        "slot",
        smoothed_mean(last_half_hour, 1).alias("recent"),
        smoothed_mean(since_midnight, 5).alias("today"),
        smoothed_mean(same_hour.orderBy(day).rangeBetween(*preceding), 5).alias(
            "this_hour"
        ),
    ).withColumn("recent_jam", col("recent") - _clip(col("recent"), _MAX_PACE / 2))
