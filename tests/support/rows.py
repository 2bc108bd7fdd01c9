"""Builders for small source tables; omitted fields get a default value or null."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbtime.session import create_literal_df
from kerbtime.sources.schemas import TABLE_SCHEMAS, to_ddl

DAY = 86_400
# 2025-10-01 08:00:00 UTC, a Wednesday, and the end of that UTC day.
MORNING_EPOCH = 1_759_305_600
MIDNIGHT_EPOCH = MORNING_EPOCH + 16 * 3600


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame with the full schema of the named source table."""
    columns = TABLE_SCHEMAS[name]
    return create_literal_df(
        spark, [tuple(map(row.get, columns)) for row in rows], to_ddl(columns)
    )


def write_lake(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet; tables not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    arrow_types = {"bigint": "int64", "int": "int32", "date": "date32"}
    for name, columns in TABLE_SCHEMAS.items():
        fields = [
            (column, arrow_types.get(dtype, dtype)) for column, dtype in columns.items()
        ]
        arrow_table = pa.Table.from_pylist([*tables.get(name, ())], pa.schema(fields))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def forecast(**overrides) -> dict:
    """Build a trip update for the default stop time, partitioned by its snapshot's UTC date."""
    defaults = {"entity_id": "e1", "route_id": "R", "arrival_delay": 0}
    return _with_partition_columns(
        {**make_stop_time(), **defaults, "feed_timestamp": MORNING_EPOCH, **overrides}
    )


def position(**overrides) -> dict:
    """Build a vehicle position row inside the service area."""
    defaults = {"entity_id": "e1", "trip_id": "T", "route_id": "R", "vehicle_id": "V"}
    gps_fields = {"latitude": 41.1, "longitude": 16.8, "speed": 20.0}
    return _with_partition_columns(
        {**defaults, **gps_fields, "feed_timestamp": MORNING_EPOCH, **overrides}
    )


def make_stop_time(**overrides) -> dict:
    """Build a scheduled ``stop_times`` row."""
    return {"trip_id": "T", "stop_id": "S", "stop_sequence": 1, **overrides}


def october(day: int) -> date:
    """Return the given day of October 2025, the month used by most test rows."""
    return date(2025, 10, day)


def epoch_to_utc(epoch: int) -> datetime:
    """Convert epoch seconds to a naive UTC datetime, as used in query results."""
    return datetime.fromtimestamp(epoch, UTC).replace(tzinfo=None)


def list_parquet_files(folder: Path) -> set[Path]:
    """List the Parquet files under ``folder`` recursively; a rewritten file has a new name."""
    return set(folder.rglob("*.parquet"))


def _with_partition_columns(row: dict) -> dict:
    return {
        "dt": epoch_to_utc(row["feed_timestamp"] or MORNING_EPOCH).date(),
        "hour": "10",
        **row,
    }
