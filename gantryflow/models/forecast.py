"""Shared types for the forecasting jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class BacktestResult(NamedTuple):
    """Predictions for a held-out period, and a single row of model and baseline error metrics."""

    predictions: DataFrame
    errors: DataFrame
