"""Input loaders shared by most named queries."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.operators.passages import passages
from gantryflow.sources.scratch import create_scratch_folder
from gantryflow.sources.tables import read_table


def load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sightings table."""
    return read_table(spark, data_dir, "sightings")


def load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segments table."""
    return read_table(spark, data_dir, "segments")


def load_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive passages from the sightings and segments tables."""
    return passages(load_sightings(spark, data_dir), load_segments(spark, data_dir))


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a new session-scoped temporary path for a job's output."""
    return f"{create_scratch_folder(spark, label).path}/output"
