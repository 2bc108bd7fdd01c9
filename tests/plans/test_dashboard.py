"""Test the dashboard tiles against a small, hard-coded mart."""

import pytest

from kerbtime.plans.dashboard import tiles
from kerbtime.plans.dashboard.tiles import DateRange
from kerbtime.plans.warehouse.mart import MART_SCHEMA
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.rows import october, table

ROUTE_NAMES = {
    "a": ("1", "Port"),
    "twin": ("1", "Port"),
    "b": (None, "Fair"),
    "c": ("3", ""),
    "d": ("4", " "),
}
MART_ROWS = [
    (october(1), "a", 1000, 240, 24.0),
    (october(2), "a", 379, 91, 24.01),
    (october(2), "twin", 100, 24, 24.0),
    (october(1), "b", 99, 0, 0.0),
    (october(3), "c", 400, 49, 12.25),
    (october(3), "d", 1, 1, 100.0),
    (october(3), "unlisted", 1, 1, 100.0),
    (october(3), None, 200, 0, 0.0),
    (None, "undated", 500, 0, 0.0),
]


@pytest.fixture(scope="module")
def routes(spark):
    rows = [
        {
            "route_id": route_id,
            "route_short_name": short_name,
            "route_long_name": long_name,
        }
        for route_id, (short_name, long_name) in ROUTE_NAMES.items()
    ]
    return table(spark, "routes", rows)


@pytest.fixture(scope="module")
def data(spark, routes):
    return tiles.dataset(create_literal_df(spark, MART_ROWS, MART_SCHEMA), routes)


def test_route_labels_and_filter_option_order(data, routes):
    labels = ["1 — Port", "4 —  ", "None — Fair", "c", "undated", "unlisted"]
    expected = [
        (label, n, october(1), october(3)) for n, label in enumerate(labels, start=1)
    ]
    assert_same_rows(tiles.get_filter_options(data).collect(), expected)
    assert [
        tiles.get_route_label(route_id, routes) for route_id in ("twin", "new")
    ] == ["1 — Port", "new"]


def test_kpis_for_each_date_range_type(data):
    date_ranges = {
        "closed": DateRange(october(1), october(2)),
        "open": DateRange(first=october(3)),
        "all": DateRange(),
        "empty": DateRange(october(9), october(9)),
    }
    assert_same_rows(
        tiles.compute_kpis(data, date_ranges).collect(),
        [
            ("closed", 1578, 355, 22.5, 3, 2),
            ("open", 602, 51, 8.5, 3, 1),
            ("all", 2180, 406, 18.6, 6, 3),
            ("empty", 0, 0, 0.0, 0, 0),
        ],
    )


def test_network_trend_is_weighted_and_routes_with_same_label_are_not_merged(data):
    network_trend_df = tiles.compute_network_trend(data, DateRange(last=october(1)))
    assert network_trend_df.collect() == [(october(1), 1099, 240, 21.84)]
    route_trend_df = tiles.get_route_trend(
        data, "1 — Port", DateRange(first=october(2))
    )
    assert_same_rows(
        route_trend_df.select("route_id", "otp_pct").collect(),
        [("a", 24.01), ("twin", 24.0)],
    )


def test_worst_routes_are_ranked_by_displayed_value(data):
    columns = ["position", "route_id", "bar_text"]
    assert_same_rows(
        tiles.rank_worst_routes(data).select(*columns).collect(),
        [
            (1, "c", "12.2% (400 obs)"),
            (2, "a", "24.0% (1,379 obs)"),
            (3, "twin", "24.0% (100 obs)"),
        ],
    )
    first_day_df = tiles.rank_worst_routes(
        data, DateRange(last=october(1)), min_observations=0, top=1
    )
    assert first_day_df.select(*columns).collect() == [(1, "b", "0.0% (99 obs)")]
