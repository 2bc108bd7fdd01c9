"""Builders for synthetic raw snapshot and timetable files."""

import json
from pathlib import Path

from kerbtime.sources.schemas import TABLE_SCHEMAS
from tests.support.rows import MORNING_EPOCH


def make_trip_snapshot(
    *delays: int, timestamp: int = MORNING_EPOCH, trip: str = "T", route: str = "R"
) -> str:
    """Build a JSON snapshot of one trip, with one forecast per delay at stops S1, S2 and so on."""
    stop_time_updates = [
        {"StopSequence": seq, "StopId": f"S{seq}", "Arrival": {"Delay": delay}}
        for seq, delay in enumerate(delays, start=1)
    ]
    trip_update = {
        "Trip": {"TripId": trip, "RouteId": route},
        "StopTimeUpdates": stop_time_updates,
    }
    return _serialize_snapshot(timestamp, [{"Id": "e1", "TripUpdate": trip_update}])


def make_position_snapshot(*vehicle_ids: str, timestamp: int = MORNING_EPOCH) -> str:
    """Build a JSON snapshot with one position per vehicle."""
    common_fields = {
        "Trip": {"TripId": "T"},
        "Position": {"Latitude": 41.1, "Longitude": 16.8},
    }
    entities = [
        {"Id": vehicle_id, "Vehicle": {"Vehicle": {"Id": vehicle_id}, **common_fields}}
        for vehicle_id in vehicle_ids
    ]
    return _serialize_snapshot(timestamp, entities)


def write_landing_file(
    landing_dir: Path, feed: str, day: str, name: str, body: str
) -> None:
    """Write a snapshot to the feed's ``hour=07`` partition for the given day."""
    write(landing_dir / feed / f"dt={day}" / "hour=07" / f"{name}.json", body)


def make_csv_header(table: str) -> str:
    """Build the CSV header line for a timetable table from its schema."""
    return ",".join(TABLE_SCHEMAS[table])


def write(path: Path, *lines: str) -> str:
    """Write lines of text to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def _serialize_snapshot(timestamp: int, entities: list[dict]) -> str:
    return json.dumps({"Header": {"Timestamp": timestamp}, "Entities": entities})
