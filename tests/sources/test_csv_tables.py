"""Test timetable CSV parsing. All input lines, including the malformed ones, are synthetic."""

import pytest
from kerbtime.sources.csv_tables import (
    parse_archived_records,
    parse_header_columns,
    read_header,
    read_records,
)
from kerbtime.sources.schemas import TABLE_SCHEMAS
from tests.support.comparison import assert_same_rows
from tests.support.raw_files import write
from tests.support.rows import table

HEADER = "\ufeffstop_id,stop_name,stop_desc,stop_lat,stop_lon"
VALID_LINES = {
    '0012,"Via ""Roma"", 3", x ,41.1,16.8': (
        "0012",
        'Via "Roma", 3',
        " x ",
        41.1,
        16.8,
    ),
    '#1,Città\\,"", 41.25 ,-1e1': ("#1", "Città\\", None, 41.25, -10.0),
    ",,,,": (None,) * 5,
    "NULL,NA,n,.5,7": ("NULL", "NA", "n", 0.5, 7.0),
}
MALFORMED_LINES = {
    "1,a,b,41": ("field_count", None),
    "1,a,b,41,16,extra": ("field_count", None),
    "1,a,b,41,16,": ("field_count", None),
    "": ("field_count", None),
    "1,a,b,north,east": ("bad_number", "stop_lat"),
    "1,a,b,41,NaN": ("bad_number", "stop_lon"),
    "1,a,b,41d,16": ("bad_number", "stop_lat"),
    "1,a,b, ,16": ("bad_number", "stop_lat"),
}


def make_static_files_df(spark, lines):
    file_metadata = {"archive_year": 2026, "file_name": "stops.txt"}
    rows = [
        {**file_metadata, "line_no": 1 + 3 * i, "line_text": line}
        for i, line in enumerate([HEADER, *lines])
    ]
    return table(spark, "static_files", rows[::-1])


def assert_lines_classified(records_df):
    valid_df = records_df.where("fault IS NULL").select(*TABLE_SCHEMAS["stops"])
    assert_same_rows(valid_df.collect(), VALID_LINES.values())
    malformed_df = records_df.where("fault IS NOT NULL").select("fault", "fault_column")
    assert_same_rows(malformed_df.collect(), MALFORMED_LINES.values())


def test_parses_archived_lines_and_flags_malformed_ones(spark):
    assert_lines_classified(
        parse_archived_records(
            make_static_files_df(spark, [*VALID_LINES, *MALFORMED_LINES]), "stops"
        )
    )


def test_keeps_times_as_strings_and_rejects_invalid_integers(spark, tmp_path):
    lines = [
        "T,25:10:00,7:05:00,0012, 3 ,,,,,1",
        "T,,,S,2.5,,,,,",
        "T,,,S,99999999999,,,,,",
    ]
    path = write(
        tmp_path / "stop_times.txt", ",".join(TABLE_SCHEMAS["stop_times"]), *lines
    )
    records_df = read_records(spark, path, TABLE_SCHEMAS["stop_times"])
    columns = [
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
        "fault_column",
    ]
    rejected_row = (None, None, "S", None, "stop_sequence")
    expected = [("25:10:00", "7:05:00", "0012", 3, None), rejected_row, rejected_row]
    assert_same_rows(records_df.select(*columns).collect(), expected)


def test_read_fails_on_part_file_with_mismatched_header(spark, tmp_path):
    write(tmp_path / "stops/1.csv", "stop_id,stop_name", "1,Port")
    write(tmp_path / "stops/2.csv", "stop_name,stop_id", "Park,2")
    header = read_header(spark, f"{tmp_path}/stops")
    columns = parse_header_columns(header, TABLE_SCHEMAS["stops"])
    records_df = read_records(spark, f"{tmp_path}/stops", columns, header)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        records_df.collect()
