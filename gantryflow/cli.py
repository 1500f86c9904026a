"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gantryflow import schemas
from gantryflow.functions.clock import in_day_range, utc_day
from gantryflow.jobs import (
    backfill,
    daily_tables,
    day_files,
    day_import,
    day_reports,
    hourly_totals,
    live_run,
    passage_history,
    quarantine,
    retention,
    segment_table,
)
from gantryflow.models import clusters, gate_flow, travel_time
from gantryflow.operators.enforcement import EVIDENCE_DAYS, speeding_offences
from gantryflow.operators.gates import gate_lanes
from gantryflow.operators.passages import passages
from gantryflow.operators.plates import plate_trace
from gantryflow.plans.catalog import named_queries, run_query
from gantryflow.session import build_session
from gantryflow.sources.keyed_table import read_keyed_table
from gantryflow.sources.tables import (
    read_path,
    read_segments,
    read_sightings,
    write_table,
)
from gantryflow.streaming import (
    chains,
    gates,
    pairing,
    presence,
    reception,
    speeds,
    styles,
    vehicles,
)
from gantryflow.streaming.job import StreamJob, validate_job_locations

BATCH_COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "profile-days": day_files.profile_day_files,
    "clean-days": day_files.clean_day_files,
    "replay-days": day_files.replay_day_files,
    "import-days": day_import.import_day_files,
    "run-days-live": live_run.run_days_live,
    "report-days": day_reports.report_day_files,
    "backfill": backfill.backfill_passages,
    "quarantine": quarantine.quarantine_messages,
    "merge-segments": segment_table.merge_segment_sheet,
    "hourly-totals": hourly_totals.merge_hourly_totals,
    "restate-passages": passage_history.restate_passages,
    "retain": retention.archive_sightings,
    "compact": daily_tables.store_sightings,
    "daily-pairs": daily_tables.store_daily_pairs,
    "plate-sketches": daily_tables.store_plate_sketches,
    "count-plates": daily_tables.count_plates,
    "unmatched": daily_tables.store_unmatched,
    "dashboard-totals": daily_tables.store_dashboard_totals,
    "export-table": read_keyed_table,
    "plate-trace": plate_trace,
    "gate-lanes": gate_lanes,
    "offences": speeding_offences,
    "fit-styles": clusters.cluster_driving_styles,
    "assign-styles": clusters.assign_driving_styles,
    "fit-day-shapes": clusters.cluster_gate_days,
    "fit-travel-times": travel_time.backtest_travel_times,
    "forecast-travel-times": travel_time.forecast_travel_times,
    "fit-gate-flow": gate_flow.backtest_gate_flow,
    "forecast-gate-flow": gate_flow.forecast_gate_flow,
}

STREAM_COMMANDS: dict[str, Callable[..., StreamJob]] = {
    "stream-decode": reception.decode_job,
    "stream-screen": reception.screen_job,
    "stream-dedup": reception.dedup_job,
    "stream-archive": reception.archive_job,
    "stream-pairs": pairing.gate_pairs_job,
    "stream-pair-table": pairing.pair_table_job,
    "stream-latest-speed": speeds.latest_speed_job,
    "stream-travel-times": speeds.travel_times_job,
    "stream-segment-speeds": speeds.segment_speeds_job,
    "stream-slowdowns": speeds.slowdown_alerts_job,
    "stream-presence": presence.segment_presence_job,
    "stream-styles": styles.driving_styles_job,
    "stream-positions": vehicles.last_position_job,
    "stream-trips": vehicles.trips_job,
    "stream-speeding": vehicles.speeding_alerts_job,
    "stream-overdue": vehicles.overdue_vehicles_job,
    "stream-gate-flow": gates.gate_flow_job,
    "stream-silences": gates.gate_silences_job,
    "stream-frequent-plates": gates.frequent_plates_job,
    "chain-speed": chains.speed_chain,
    "chain-presence": chains.presence_chain,
    "chain-plate-features": chains.plate_features_chain,
}

_FEED_HELP = "a folder or kafka://BROKERS/TOPIC"

# Maps each job parameter to its type converter and help text.
OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "name": (str, "a named query"),
    "data_dir": (str, "folder of the tables, each NAME.parquet"),
    "raw_folder": (str, "folder of semicolon-separated day files"),
    "day_folder": (str, "folder of cleaned, comma-separated day files"),
    "folders": (
        lambda text: text.split(","),
        "folders of day files, separated by commas",
    ),
    "header": (
        str,
        "header line of the files, which gives their separator and columns",
    ),
    "sightings": (str, "table of typed sightings"),
    "messages": (str, "table of sighting messages"),
    "sheet": (str, "hand-typed segment list, Parquet or .csv"),
    "segments": (str, "segment table, Parquet or .csv, or 'built-in'"),
    "model": (str, "folder of a saved model"),
    "source": (str, _FEED_HELP),
    "output": (str, f"output folder; where a job publishes, 'console' or {_FEED_HELP}"),
    "table": (str, "folder of the table"),
    "history": (str, "folder of the passage history"),
    "archive": (str, "folder of the sightings that still have their plates"),
    "counts": (str, "folder of the hourly counts of older sightings"),
    "rejected": (str, "folder for the messages that are set aside"),
    "progress": (str, "durable folder for the job's offsets and state"),
    "first_day": (dt.date.fromisoformat, "first day to process, YYYY-MM-DD"),
    "last_day": (dt.date.fromisoformat, "last day to process, YYYY-MM-DD"),
    "day": (dt.date.fromisoformat, "YYYY-MM-DD"),
    "new_start": (
        dt.datetime.fromisoformat,
        "new time of the first sighting, ISO 8601, UTC",
    ),
    "loads": (int, "number of loads to cut the new sightings into"),
    "keep_days": (int, "days for which plates are kept, the latest included"),
    "batch_lines": (int, "most lines to pair in one batch"),
    "plate": (int, "a plate; by default the most sighted one"),
    "gate": (int, "a gate; by default all"),
    "lateness_s": (int, "seconds that a row may trail the latest one and still count"),
    "max_ahead_s": (int, "seconds that a sighting's time may lie after its arrival"),
    "late_after_s": (int, "seconds of delivery lag above which a row is late"),
    "silence_s": (int, "seconds without a sighting that make a silence"),
    "limit_kmh": (float, "speed limit"),
    "jam_factor": (float, "multiple of the usual travel time that raises an alert"),
    "share": (float, "share of a gate's sightings that makes a plate frequent"),
    "decay": (float, "weight that earlier drives keep with each day of traffic"),
    "listed_gates_only": (
        bool,
        "also set aside the sightings of gates that are in no segment",
    ),
    "complete": (bool, "publish all windows with every batch"),
}

_TABLE_SCHEMAS = {
    "messages": schemas.MESSAGES_SCHEMA,
    "sheet": schemas.SEGMENT_SHEETS_SCHEMA,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "gantryflow", description="Motorway plate-camera analytics"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_fn in {**BATCH_COMMANDS, **STREAM_COMMANDS}.items():
        doc = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter, default in _option_defaults(job_fn).items():
            _add_option(subparser, parameter, default)
        if name in STREAM_COMMANDS:
            _add_stream_options(subparser)
        else:
            _add_result_options(
                subparser, has_output="output" in _option_defaults(job_fn)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(f"gantryflow {options.command}", options.master)
    if options.command in STREAM_COMMANDS:
        validate_job_locations(spark, options.output, options.progress)
    job_fn = {**BATCH_COMMANDS, **STREAM_COMMANDS}[options.command]
    result = job_fn(**_build_arguments(spark, job_fn, vars(options)))
    if isinstance(result, StreamJob):
        _run_stream(spark, result, options)
    elif options.save_to is None:
        _show_result(result, options.rows)
    else:
        _show_result(write_table(result, options.save_to), options.rows)


def _option_defaults(job_fn: Callable) -> dict[str, object]:
    defaults = {}
    for name, parameter in inspect.signature(job_fn).parameters.items():
        if name == "passages":
            defaults.update(sightings=parameter.default, segments=parameter.default)
        elif name != "spark":
            defaults[name] = parameter.default
    # Incremental and history jobs get no date filter: excluded days would be lost permanently.
    if "sightings" in defaults and not defaults.keys() & {"loads", "history"}:
        defaults.update(first_day=None, last_day=None)
    return defaults


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag, (converter, help_text) = f"--{name.replace('_', '-')}", OPTIONS[name]
    if name == "name":
        parser.add_argument(name, choices=sorted(named_queries()), help=help_text)
    elif converter is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    else:
        suffix = "" if default is None else f" (default: {default})"
        parser.add_argument(
            flag, type=converter, default=default, help=help_text + suffix
        )


def _add_result_options(parser: argparse.ArgumentParser, has_output: bool) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    parser.set_defaults(save_to=None)
    if not has_output:
        parser.add_argument(
            "--output",
            dest="save_to",
            metavar="OUTPUT",
            help="new folder to store the result in",
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stage", type=int, help="run only this stage of a chain, from 1"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--interval-s", type=int, default=10, help="seconds between batches"
    )
    mode.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    mode.add_argument(
        "--close-at",
        type=dt.datetime.fromisoformat,
        help="the feed ended at this time: process the rest and release all open windows",
    )


def _build_arguments(spark: SparkSession, job_fn: Callable, options: Mapping) -> dict:
    kwargs = {name: options[name] for name in _option_defaults(job_fn)}
    for name in kwargs.keys() & _TABLE_SCHEMAS.keys():
        kwargs[name] = read_path(spark, kwargs[name], _TABLE_SCHEMAS[name])
    parameters = inspect.signature(job_fn).parameters
    first_day = kwargs.get("first_day")
    last_day = kwargs.get("last_day")
    if "sightings" in kwargs:
        # Pad the range: passages can span midnight, and offences use evidence from other days.
        pad_days = (
            EVIDENCE_DAYS
            if job_fn is speeding_offences
            else int("passages" in parameters)
        )
        padding = dt.timedelta(days=pad_days)
        date_range = first_day and first_day - padding, last_day and last_day + padding
        kwargs["sightings"] = read_sightings(spark, kwargs["sightings"], *date_range)
    if "segments" in kwargs:
        kwargs["segments"] = read_segments(spark, kwargs["segments"])
    if "passages" in parameters:
        passages_df = passages(kwargs["sightings"], kwargs["segments"])
        kwargs["passages"] = passages_df.filter(
            in_day_range(utc_day("exited_at"), first_day, last_day)
        )
    return {name: spark if name == "spark" else kwargs[name] for name in parameters}


def _run_stream(
    spark: SparkSession, job: StreamJob, options: argparse.Namespace
) -> None:
    if options.stage is not None:
        if not 1 <= options.stage <= len(job.stages):
            raise SystemExit(f"--stage must be between 1 and {len(job.stages)}")
        job = replace(job, stages=[job.stages[options.stage - 1]])
    if options.once or options.close_at:
        dropped_count = job.close(options.close_at) if options.close_at else job.drain()
        print(f"{dropped_count} state rows dropped as late")
    else:
        job.start(options.interval_s)
        spark.streams.awaitAnyTermination()


def _show_result(
    result: DataFrame | Mapping[str, DataFrame] | tuple, num_rows: int
) -> None:
    if isinstance(result, DataFrame):
        result.printSchema()
        result.show(num_rows, truncate=80)
        return
    for name, value in (
        result if isinstance(result, Mapping) else result._asdict()
    ).items():
        print(name)
        _show_result(value, num_rows)
