"""Match unreadable and misread sightings to the most likely vehicle.

A vehicle read before and after a gate, but not at it, implies a missed read (``is_hole``) whose
time can be estimated accurately. A suspect read at that gate matches the missed read if they are
mutual nearest neighbours in time and their countries do not conflict. Matching is then repeated
on the unmatched events. Plate codes are anonymised, so string similarity cannot be used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from gantryflow.functions.countries import normalize_country_code
from gantryflow.functions.speed import MAX_PLAUSIBLE_KMH, speed_kmh
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.plates import is_impossible_travel
from gantryflow.operators.reads import (
    BLOCK_S,
    READ_KEYS,
    with_previous_read,
    drop_null_rows,
)
from gantryflow.operators.routing import explode_skipped_gates
from gantryflow.sources.scratch import ScratchWorkspace, materialize

# Typical error in a missed read's estimated time, and the maximum error allowed for a match.
TYPICAL_ERROR_S = 6.0
TOLERANCE_S = 30

# A code with this many impossible gate transitions is a placeholder shared by many vehicles.
PLACEHOLDER_MIN_JUMPS = 10
PLACEHOLDER_JUMP_SHARE = 0.03

_EVENT_COLUMNS = ("event", "second", "is_hole", "plate", "defect")


def recover_plates(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per suspect read that was matched to a vehicle.

    ``read_as`` is the code the camera reported and ``defect`` is why it is suspect: ``no_plate``,
    ``placeholder`` or ``seen_once``. ``plate`` is the matched vehicle, ``error_s`` is the absolute
    difference from its estimated time, and ``confidence`` (0 to 1) decreases as competing
    candidates get closer. Sightings with the same code, gate and second count as distinct reads
    if their lane or country differs.
    """
    with ScratchWorkspace(sightings.sparkSession) as scratch:
        events = _build_match_events(sightings, segments, scratch)
        country_matches, unmatched = _match_until_converged(
            drop_null_rows(events, "country"), ["gate", "country"], scratch
        )
        gate_matches, _ = _match_until_converged(
            unmatched.filter(isnull("defect")).unionByName(
                events.filter(isnull("country"))
            ),
            ["gate"],
            scratch,
        )
        return materialize(
            country_matches.unionByName(gate_matches).drop("events"), "recovered"
        )


def merge_recovered_reads(
    sightings: DataFrame, recovered: DataFrame, min_confidence: float
) -> DataFrame:
    """Union sightings with recovered reads meeting ``min_confidence``, as plate, gate and time."""
    accepted = recovered.filter(col("confidence") >= min_confidence)
    return sightings.select(*READ_KEYS).unionByName(accepted.select(*READ_KEYS))


def _find_suspect_plates(transitions: DataFrame) -> DataFrame:
    read_count = count("*")
    jump_count = count_if(is_impossible_travel())
    defect = when(read_count == 1, "seen_once").when(
        jump_count
        >= greatest(lit(PLACEHOLDER_MIN_JUMPS), read_count * PLACEHOLDER_JUMP_SHARE),
        "placeholder",
    )
    return drop_null_rows(
        transitions.groupBy("plate").agg(defect.alias("defect")), "defect"
    )


def _build_match_events(
    sightings: DataFrame, segments: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Union suspect reads (non-null ``defect``) with missed reads and assign ``event`` IDs."""
    normalized = drop_null_rows(sightings, "gate", "seen_at").withColumn(
        "country", normalize_country_code("country")
    )
    reads = (
        drop_null_rows(normalized, "plate")
        .groupBy(*READ_KEYS)
        .agg(F.min("country").alias("country"))
    )
    transitions = scratch.store(with_previous_read(reads), "steps")
    suspect_plates = scratch.store(_find_suspect_plates(transitions), "doubtful-codes")
    placeholders = broadcast_if_small(
        suspect_plates.filter(col("defect") == "placeholder")
    )
    # Null and placeholder plates are hot keys; exclude them from the shuffle join to avoid skew.
    regular_reads = transitions.join(placeholders, "plate", "anti")
    flagged = normalized.join(placeholders, "plate", "left").withColumn(
        "defect", when(isnull("plate"), "no_plate").otherwise(col("defect"))
    )
    unreadable = (
        drop_null_rows(flagged, "defect")
        .select(*READ_KEYS, "lane", "country", "defect")
        .distinct()
    )
    suspect_events = _reads_to_events(unreadable).unionByName(
        _reads_to_events(regular_reads.join(suspect_plates, "plate"))
    )
    events = suspect_events.unionByName(
        _find_missed_reads(regular_reads, segments), allowMissingColumns=True
    )
    return scratch.store(
        events.withColumn("event", monotonically_increasing_id()), "events"
    )


def _reads_to_events(reads: DataFrame) -> DataFrame:
    epoch_s = unix_seconds("seen_at").alias("second")
    return reads.select("gate", "country", epoch_s, "plate", "defect")


def _find_missed_reads(transitions: DataFrame, segments: DataFrame) -> DataFrame:
    epoch_s = unix_seconds("previous_at") + F.round("offset_s").cast("bigint")
    return (
        drop_null_rows(
            explode_skipped_gates(transitions, segments, two_way=True), "offset_s"
        )
        .filter(speed_kmh(col("route_km"), col("gap_s")) <= MAX_PLAUSIBLE_KMH)
        .select(
            col("missed_gate").alias("gate"),
            "country",
            epoch_s.alias("second"),
            "plate",
        )
    )


def _match_until_converged(
    events: DataFrame, keys: Sequence[str], scratch: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Match until no pair within the tolerance remains. Return matches and unmatched events."""
    match_batches = []
    while True:
        matches, metrics = scratch.store_with(
            _match_mutual_nearest(events, keys), "matches", pairs=count("*")
        )
        match_batches.append(matches)
        if not metrics["pairs"]:
            return reduce(DataFrame.unionByName, match_batches), events
        matched = matches.select(explode("events").alias("event"))
        previous = events
        events = scratch.store(events.join(matched, "event", "anti"), "unmatched")
        scratch.release(previous)


def _match_mutual_nearest(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair suspect reads and missed reads that are mutual nearest neighbours within ``keys``.

    Such pairs are adjacent in time order, so a sort finds them all without enumerating candidate
    pairs. The events on either side of a pair are its competing candidates.
    """
    current = col("this")
    following = col("following")
    suspect_read = when(current["is_hole"], following).otherwise(current)
    missed_read = when(current["is_hole"], current).otherwise(following)
    error_s = following["second"] - current["second"]

    def score_competitor(competitor: Column) -> Column:
        target = when(competitor["is_hole"], suspect_read).otherwise(missed_read)
        return _likelihood(_capped_time_diff_s(competitor["second"], target["second"]))

    total_likelihood = (
        _likelihood(error_s) * current["ties"] * following["ties"]
        + score_competitor(col("before"))
        + score_competitor(col("after"))
    )
    return (
        _build_neighbor_windows(events, keys)
        .filter(current["is_hole"] != following["is_hole"])
        .filter((error_s < current["back_s"]) & (error_s <= following["ahead_s"]))
        .select(
            "gate",
            timestamp_seconds(suspect_read["second"]).alias("seen_at"),
            suspect_read["plate"].alias("read_as"),
            suspect_read["defect"].alias("defect"),
            missed_read["plate"].alias("plate"),
            error_s.alias("error_s"),
            (_likelihood(error_s) / total_likelihood).alias("confidence"),
            array(suspect_read["event"], missed_read["event"]).alias("events"),
        )
    )


def _build_neighbor_windows(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build sliding windows of four events: ``before``, ``this``, ``following`` and ``after``.

    ``back_s`` and ``ahead_s`` are the gaps to the previous and next event of the opposite type.
    Events with the same second and type are split into partitions by row number (``line``), and
    each partition is further split into overlapping time blocks.
    """
    epoch_s = col("second")
    is_missed = col("is_hole")
    overlap_s = 2 * TOLERANCE_S
    blocks = sequence(
        floor((epoch_s - overlap_s) / BLOCK_S), floor((epoch_s + overlap_s) / BLOCK_S)
    )
    tie_window = Window.partitionBy(*keys, "second", "is_hole")
    block_window = Window.partitionBy(*keys, "line", "block")
    asc_window = block_window.orderBy("second", "is_hole")
    desc_window = block_window.orderBy(desc("second"), desc("is_hole"))

    def seconds_to_opposite_type(window: WindowSpec) -> Column:
        def last_time_where(condition: Column) -> Column:
            return last(when(condition, epoch_s), ignorenulls=True).over(window)

        return _capped_time_diff_s(
            epoch_s,
            when(is_missed, last_time_where(~is_missed)).otherwise(
                last_time_where(is_missed)
            ),
        )

    neighbors = {
        "before": lag("this").over(asc_window),
        "following": lead("this").over(asc_window),
        "after": lead("this", 2).over(asc_window),
    }
    return (
        events.withColumn("is_hole", isnull("defect"))
        .withColumn("line", row_number().over(tie_window.orderBy("plate", "defect")))
        .withColumn("ties", count("*").over(tie_window))
        .withColumn("block", explode(blocks))
        .withColumn("ahead_s", seconds_to_opposite_type(desc_window))
        .withColumn("back_s", seconds_to_opposite_type(asc_window))
        .withColumn("this", struct(*_EVENT_COLUMNS, "ties", "back_s", "ahead_s"))
        .withColumns(neighbors)
        .filter(col("block") == floor(epoch_s / BLOCK_S))
    )


def _capped_time_diff_s(left: Column, right: Column) -> Column:
    """Return the absolute gap in seconds, or ``TOLERANCE_S + 1`` if it is larger or null."""
    return least(F.abs(left - right), lit(TOLERANCE_S + 1))


def _likelihood(error_s: Column) -> Column:
    return exp(-error_s / TYPICAL_ERROR_S)
