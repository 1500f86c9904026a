"""Validate sighting messages and quarantine the invalid ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from gantryflow.operators.messages import validate_sightings
from gantryflow.schemas import SIGHTING_RECORD
from gantryflow.sources.batch_folder import BatchFolder

ACCEPTED = "accepted"
REJECTED = "rejected"


class QuarantineResult(NamedTuple):
    """The accepted messages, rejected messages and rejection counts written for one load."""

    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def quarantine_messages(
    messages: DataFrame, segments: DataFrame, output: str
) -> QuarantineResult:
    """Validate a load of sighting messages and quarantine invalid ones with a rejection reason.

    The load is written in a single pass to a new batch of ``<output>/messages``: typed rows under
    ``verdict=accepted``, raw payloads under ``verdict=rejected``. Message counts per rejection
    reason are written to ``<output>/counts``.
    """
    spark = messages.sparkSession
    is_invalid = col("reason").isNotNull()
    validated = validate_sightings(messages, segments).withColumns(
        {
            "payload": when(is_invalid, col("payload")),
            "verdict": when(is_invalid, REJECTED).otherwise(ACCEPTED),
        }
    )
    stored = BatchFolder(spark, f"{output}/messages").save(
        validated, split_by=["verdict"]
    )
    accepted = stored.filter(col("verdict") == ACCEPTED)
    rejected = stored.filter(col("verdict") == REJECTED)
    counts = rejected.groupBy("reason").agg(count("*").alias("messages"))
    return QuarantineResult(
        accepted.select("msg_id", *SIGHTING_RECORD.fields, "received_at"),
        rejected.select("msg_id", "reason", "received_at", "payload"),
        BatchFolder(spark, f"{output}/counts").save(counts),
    )
