"""Tests for distance joins and the nearest available bike lookup. All locations are synthetic."""

import json
import math
import random

from almoner.operators.proximity import EARTH_RADIUS_M, join_within_distance
from almoner.plans.stations import feeds
from almoner.plans.stations.jobs import station_nearest_bikes
from tests.comparison import assert_rows_equal
from tests.datasets import raw_table, table, write_tables

COORDINATE_TYPE = "struct<lat: double, lon: double>"
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def great_circle_distance_metres(*locations):
    angles = [
        (math.radians(location["lat"]), math.radians(location["lon"]))
        for location in locations
    ]
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.dist(*vectors) / 2))


def test_distance_join_finds_all_nearby_pairs_including_poles_and_antimeridian(
    spark, as_if_large
):
    rng, locations = random.Random(3), []
    for _ in range(60):
        dlat = rng.uniform(-0.02, 0.02)
        dlon = rng.uniform(-0.02, 0.02)
        locations += [
            (dlat, dlon),
            (38.9 + dlat, -77 + dlon),
            (60 + dlat, math.copysign(180, dlon) - dlon),
        ]
        locations.append((math.copysign(90, dlat) - dlat, rng.uniform(-180, 180)))
    rows = [
        (i, i % 3, {"lat": lat, "lon": lon}) for i, (lat, lon) in enumerate(locations)
    ]
    origins_df = table(spark, f"start int, hour int, origin {COORDINATE_TYPE}", rows)
    destinations_df = table(
        spark, f"end int, hour int, destination {COORDINATE_TYPE}", rows
    )
    pairs = [
        (a, b, great_circle_distance_metres(start, end))
        for a, hour_a, start in rows
        for b, hour_b, end in rows
        if hour_a == hour_b
    ]
    expected = [pair for pair in pairs if pair[2] <= 1000]
    assert len(expected) > 3 * len(rows)
    actual = (
        join_within_distance(origins_df, destinations_df, ["hour"], 1000)
        .select("start", "end", "distance_m")
        .collect()
    )
    assert_rows_equal(
        *(
            [(a, b, round(metres)) for a, b, metres in result]
            for result in (actual, expected)
        )
    )


def test_empty_station_is_matched_to_nearest_renting_station_with_bikes(
    spark, tmp_path
):
    def make_feed_row(fetch_id, object_name, last_updated, fields, rows):
        stations = [dict(zip(fields.split(), row)) for row in rows]
        return (
            fetch_id,
            object_name,
            json.dumps({"last_updated": last_updated, "data": {"stations": stations}}),
        )

    locations = [
        ("empty", 0, 179.999),
        ("b", 0, -179.999),
        ("a", 0, -179.999),
        ("further", 0, 179.991),
    ]
    locations += [
        ("too far", 0, 179.989),
        ("closed", 0, 179.999),
        ("moved", 91, 0),
        ("emptied", 0.5, 179.999),
    ]
    readings = [
        (name, 3700, 2, 1)
        for name in ("empty", "a", "b", "further", "too far", "moved", "emptied")
    ]
    readings += [
        ("empty", 7199, 0, 0),
        ("closed", 3700, 5, 0),
        ("empty", 7200, 0, 1),
        ("unplaced", 3700, 0, 1),
    ]
    status_fields = "station_id last_reported num_bikes_available is_renting"
    feed_rows = [
        make_feed_row(1, feeds.INFORMATION, 20, "station_id lat lon", locations),
        make_feed_row(
            2, feeds.INFORMATION, 10, "station_id lat lon", [("moved", 0, 179.999)]
        ),
        make_feed_row(3, feeds.STATUS, 20, status_fields, readings),
        make_feed_row(
            4,
            feeds.STATUS,
            10,
            status_fields,
            [("emptied", 3700, 0, 1), ("a", 3800, -1, 1)],
        ),
    ]
    feed_df = raw_table(spark, "station_feed", "fetch_id object_name body", feed_rows)
    unmatched = [
        (name, hour, 0, None, None)
        for name, hour in (("empty", 7200), ("unplaced", 3600), ("emptied", 3600))
    ]
    assert_rows_equal(
        station_nearest_bikes(spark, write_tables(tmp_path, station_feed=feed_df)),
        [("empty", 3600, 3, "a", 0.002 * METRES_PER_DEGREE), *unmatched],
    )
