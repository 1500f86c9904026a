"""Update the segment table from manually entered sheets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gantryflow.operators import segment_sheets
from gantryflow.sources.batch_folder import BatchFolder


class SheetMergeResult(NamedTuple):
    """The merged segments, the rejected rows, and the shared exits that need manual review."""

    segments: DataFrame
    rejected: DataFrame
    shared_exits: DataFrame


def merge_segment_sheet(
    sheet: DataFrame, segments: DataFrame, output: str
) -> SheetMergeResult:
    """Validate a segment sheet and upsert it, by entry gate, into a copy of the segment table.

    Writes a new batch to each of ``<output>/segments``, ``rejected`` and ``shared_exits``. Any
    job, including the next merge, can use ``<output>/segments`` as its segment table.
    """

    def save_batch(df: DataFrame, name: str) -> DataFrame:
        return BatchFolder(sheet.sparkSession, f"{output}/{name}").save(df)

    validated = segment_sheets.validate_sheet(sheet)
    rejected = validated.filter(col("reason").isNotNull()).drop("length_km")
    merged = save_batch(segment_sheets.merge_sheet(segments, validated), "segments")
    return SheetMergeResult(
        merged,
        save_batch(rejected, "rejected"),
        save_batch(segment_sheets.shared_exits(merged), "shared_exits"),
    )
