"""Trip and zone jobs: DuckDB SQL on the shared tables, known geometry answers."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import geo
from rivulet.plans import trips as P
from rivulet.sources.geojson import read_geojson_zones
from tests.compare import assert_same

CASES = [
    (P.extract_stations, P.EXTRACT_STATIONS_SQL),
    (P.station_departures, P.STATION_DEPARTURES_SQL),
    (P.zone_outer_rings, P.ZONE_OUTER_RINGS_SQL),
    (P.station_zones, P.STATION_ZONES_SQL),
    (P.departures_per_zone, P.DEPARTURES_PER_ZONE_SQL),
    (P.trip_duration_summary, P.TRIP_DURATION_SUMMARY_SQL),
    (P.posts_in_bounding_box, P.POSTS_IN_BOUNDING_BOX_SQL),
    (P.clean_trips, P.CLEAN_TRIPS_SQL),
    (P.rider_age_stats, P.RIDER_AGE_STATS_SQL),
    (P.station_first_zone, P.STATION_FIRST_ZONE_SQL),
    (P.zone_station_map, P.ZONE_STATION_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


L_SHAPE = [[0.0, 0.0], [4.0, 0.0], [4.0, 2.0], [2.0, 2.0], [2.0, 4.0], [0.0, 4.0], [0.0, 0.0]]


def _f(rings):
    return [[[float(v) for v in p] for p in ring] for ring in rings]


def test_l_shape_inside_outside_and_boundary(spark):
    zones = spark.createDataFrame([("1", "L", "b", [_f([L_SHAPE, [[1, 1], [1.5, 1], [1.5, 1.5], [1, 1]]])])],
                                  "location_id string, zone string, borough string, coordinates array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(
        [(1, 1), (1, 2), (1, 3), (3, 3), (5, 1), (0, 1), (4, 1), (2, 3), (0, 0), (3, 2)])], "id long, lng double, lat double")
    got = {r.id: r.location_id for r in geo.point_in_polygon_join(pts, geo.outer_rings(zones)).collect()}
    # holes are ignored, so (1, 1) inside the hole still matches
    assert got == {0: "1", 1: "1", 2: "1", 3: None, 4: None, 5: "1", 6: "1", 7: "1", 8: "1", 9: "1"}


def test_shared_edge_gives_one_row_per_zone(spark):
    a = _f([[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]])
    b = _f([[[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]])
    c = _f([[[5, 5], [6, 5], [6, 6], [5, 5]]])
    zones = spark.createDataFrame([("a", "A", "x", [a]), ("b", "B", "x", [b, c])],
                                  "location_id string, zone string, borough string, coordinates array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 0.5), (2, 5.5, 5.2), (3, 9.0, 9.0)], "id long, lng double, lat double")
    for scale in (0.3, 1.0, 1000.0):
        wide = zones.withColumn("coordinates", F.transform("coordinates", lambda p: F.transform(
            p, lambda ring: F.transform(ring, lambda xy: F.transform(xy, lambda v: v * scale)))))
        far = pts.select("id", (F.col("lng") * scale).alias("lng"), (F.col("lat") * scale).alias("lat"))
        got = sorted((r.id, r.location_id or "") for r in
                     geo.point_in_polygon_join(far, geo.outer_rings(wide)).collect())
        assert got == [(1, "a"), (1, "b"), (2, "b"), (3, "")]


def test_geojson_reader(spark, tmp_out):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"location_id": "1", "zone": "Z", "borough": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[L_SHAPE]]}},
        {"type": "Feature", "properties": {"location_id": "2", "zone": "Y", "borough": "B"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}}]}
    path = os.path.join(tmp_out, "zones.geojson")
    with open(path, "w") as fh:
        json.dump(fc, fh, indent=2)
    z = read_geojson_zones(spark, path)
    rings = {r.location_id: r.n_points for r in geo.outer_rings(z).collect()}
    assert rings == {"1": 7, "2": 4}


def test_station_clusters_laws(spark, sf001):
    got = P.station_clusters(spark, sf001).collect()
    ids = [r.id for r in got]
    assert sorted(ids) == sorted(r.id for r in P.station_departures(spark, sf001).collect())
    centers = {(r.center_lat, r.center_lng) for r in got}
    assert len(centers) <= 3
    for r in got:
        d = math.dist((r.lat, r.lng), (r.center_lat, r.center_lng))
        assert all(d <= math.dist((r.lat, r.lng), c) + 1e-9 for c in centers)


def test_first_strict_mode(spark):
    a = _f([[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]])
    b = _f([[[1, 0], [3, 0], [3, 2], [1, 2], [1, 0]]])
    zones = spark.createDataFrame([("a", "A", "x", [a]), ("b", "B", "x", [b])],
                                  "location_id string, zone string, borough string, coordinates array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.5, 1.0), (2, 1.0, 1.0), (3, 2.5, 1.0), (4, 0.0, 1.0)], "id long, lng double, lat double")
    got = {r.id: r.location_id for r in geo.point_in_polygon_join(pts, geo.outer_rings(zones), mode="first_strict").collect()}
    # 1.5 lies inside both: the first zone wins; 1.0 is on b's edge but inside a; 0.0 is only on a's edge.
    assert got == {1: "a", 2: "a", 3: "b", 4: None}


def test_a_huge_zone_takes_few_cells(spark):
    def square(x, w):
        return _f([[[x, 0], [x + w, 0], [x + w, w], [x, w], [x, 0]]])

    zones = spark.createDataFrame([(str(i), "z", "b", [square(i, 1)]) for i in range(9)] + [("99", "huge", "b", [square(-5, 2000)])],
                                  "location_id string, zone string, borough string, coordinates array<array<array<array<double>>>>")
    rings = geo.outer_rings(zones)
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 900.0, 900.0), (3, -6.0, 0.0)], "id long, lng double, lat double")
    got = sorted((r.id, r.location_id or "") for r in geo.point_in_polygon_join(pts, rings).collect())
    assert got == [(1, "0"), (1, "99"), (2, "99"), (3, "")]
    # Only the boxes that hold a point become candidates.
    coords = pts.select(F.col("lng").alias("_px"), F.col("lat").alias("_py"))
    assert geo._candidates(coords, rings.withColumn("_ring", F.xxhash64("ring"))).count() == 3


def test_station_map_layer_reads_back(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "layer")
    want = {r.location_id: str(r.stations) for r in P.zone_station_map(spark, sf001, path).collect()}
    back = read_geojson_zones(spark, path, ("location_id", "stations"))
    assert {r.location_id: r.stations for r in back.collect()} == want
    shapes = spark.read.parquet(os.path.join(sf001, "zones.parquet")).select("location_id", "coordinates")
    assert back.select("location_id", "coordinates").exceptAll(shapes).isEmpty()


def test_trip_lines_match_the_csv_module(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "trip_lines.parquet")).where("line_no > 1").collect()
    names = []
    for r in lines:
        if r.value.count('"') % 2:
            continue
        f = next(csv.reader([r.value]), [])
        try:
            fields = [None if v in ("", "null") else v for v in f[:15]]
            [int(fields[i]) for i in (0, 3, 7, 11, 13, 14) if fields[i] is not None]
            [dt.datetime.fromisoformat(fields[i]) for i in (1, 2) if fields[i] is not None]
            [float(fields[i]) for i in (5, 6, 9, 10) if fields[i] is not None]
        except (ValueError, IndexError):
            continue
        names.append((fields[4], fields[8], fields[12]))
    got = P.ingest_trip_files(spark, sf001)
    rows = got.collect()
    assert sorted(((r.start_station_name, r.end_station_name, r.usertype) for r in rows), key=repr) == sorted(names, key=repr)


def test_csv_lines_with_odd_fields(spark):
    from rivulet.sources.files import parse_csv_lines
    good = ['1,"a, ""b""",2026-03-02 08:00:00.5', ',"",null,extra,"x, y"', '2,, "']
    bad = ["", "1,a", 'x,a,', '1,"a,2026-03-02 08:00:00', '1,a,soon', '1,a,,"open', None]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    got = parse_csv_lines(df, "n int, s string, t timestamp", ("", "null")).selectExpr("n", "s", "cast(t as string) t").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 'a, "b"', "2026-03-02 08:00:00.5"), (None, None, None)]
