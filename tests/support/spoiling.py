"""Inject synthetic duplicates, nulls and key skew into the sample tables for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from kerbtime.sources.schemas import ARCHIVE_TABLES, FOLDER_COLUMNS, TABLE_SCHEMAS

NULL_FRACTION = 0.02
# Key columns to skew in each table: a single value is assigned to about a third of the rows.
HOT_KEY_COLUMNS = {
    "trip_updates": ["trip_id", "route_id"],
    "vehicle_position": ["vehicle_id"],
    "stop_times": ["trip_id"],
    "trips": ["block_id"],
    "shapes": ["shape_id"],
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy a directory of tables, corrupting all except those with trusted keys."""
    rng = np.random.default_rng(1)
    for name in TABLE_SCHEMAS:
        if (source_dir / f"{name}.parquet").exists():
            table = pq.read_table(source_dir / f"{name}.parquet")
            if name not in (*ARCHIVE_TABLES, "route_id_mapping"):
                table = _corrupt_table(table, HOT_KEY_COLUMNS.get(name, []), rng)
            pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def _corrupt_table(
    table: pa.Table, hot_key_columns: list[str], rng: np.random.Generator
) -> pa.Table:
    """Duplicate rows, then add skew and nulls, yielding both exact and conflicting duplicates."""
    indices = np.arange(len(table))
    table = table.take(
        rng.permutation([*indices, *rng.choice(indices, len(table) // 5)])
    )
    columns = {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if name in hot_key_columns:
            values = pc.if_else(rng.random(len(table)) < 1 / 3, pc.min(values), values)
        if name not in FOLDER_COLUMNS:
            values = pc.if_else(rng.random(len(table)) < NULL_FRACTION, None, values)
        columns[name] = values
    return pa.table(columns)
