"""Builders for small test inputs. All plates, gates and timestamps are synthetic."""

import datetime as dt
import itertools
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gantryflow import schemas

MONDAY = dt.datetime(2024, 3, 4)
DAY_S = 86400

# A road through gates 1 to 5; each segment takes 300 seconds at 120 km/h.
ROAD = [(1, 2, 10.0), (2, 3, 10.0), (3, 4, 10.0), (4, 5, 10.0)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> dt.datetime:
    """Return the naive UTC timestamp ``seconds`` after ``MONDAY``."""
    return MONDAY + dt.timedelta(seconds=seconds)


def make_sighting(plate, gate, offset_s, lane=1.0, country="T", received=None) -> tuple:
    """Build a sighting row, by default received one second after its event time."""
    seen_at = None if offset_s is None else at(offset_s)
    received_at = at((offset_s or 0) + 1 if received is None else received)
    return plate, gate, lane, seen_at, country, received_at


def make_trip_sightings(
    plate: int, start: int, gates: Iterable[int], each_s: int = 300
) -> list[tuple]:
    """Build the sightings of a vehicle that passes one gate every ``each_s`` seconds."""
    return [
        make_sighting(plate, gate, start + index * each_s)
        for index, gate in enumerate(gates)
    ]


def make_sighting_payload(plate: int, gate: int, offset_s: int) -> str:
    return f"{plate},{gate},1.0,{at(offset_s)},T"


def make_pair_payload(
    plate: int, first_seen_s: int, last_seen_s: int, sightings: int, entry_gate: int = 1
) -> str:
    return f"{plate},{entry_gate},{entry_gate + 1},10.0,{at(first_seen_s)},{at(last_seen_s)},{sightings}"


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every table as Parquet to ``data_dir`` and return its path; omitted ones are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


class TableFactory:
    """Builds DataFrames from tuples."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def of(self, schema: str, rows: Sequence[tuple]) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(schema, rows))

    def sightings(self, rows: Sequence[tuple]) -> DataFrame:
        return self.of(schemas.SIGHTINGS_SCHEMA, rows)

    def segments(self, rows: Sequence[tuple] = tuple(ROAD)) -> DataFrame:
        return self.of(schemas.SEGMENTS_SCHEMA, rows)


class LiveFeed:
    """A streaming file source for tests, with output and checkpoint paths for the consuming job."""

    def __init__(self, base_dir: Path):
        self.source, self.output, self.progress = (
            str(base_dir / name) for name in ("source", "output", "progress")
        )
        Path(self.source).mkdir(parents=True)
        self._numbers = itertools.count(1)
        self._files = itertools.count()

    @property
    def locations(self) -> tuple[str, str, str]:
        return self.source, self.output, self.progress

    def send(self, *payloads: str | bytes | None) -> None:
        """Publish messages with sequential IDs starting at 1 and arrival times one second apart."""
        payloads_with_ids = zip(payloads, self._numbers, strict=False)
        self._write(
            schemas.MESSAGES_SCHEMA,
            [(msg_id, payload, at(msg_id)) for payload, msg_id in payloads_with_ids],
        )

    def send_sightings(self, *rows: tuple) -> None:
        self._write(schemas.SIGHTINGS_SCHEMA, rows)

    def _write(self, schema: str, rows: Sequence[tuple]) -> None:
        temp_path = Path(self.source, "_unfinished")
        pq.write_table(make_arrow_table(schema, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(self._files)}.parquet"))
