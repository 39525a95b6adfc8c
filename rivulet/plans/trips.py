"""Bike-trip jobs over the ``trips`` and ``zones`` tables, and located posts.

Station extraction and departure weights, point-in-polygon matching of
stations and departures to city zones, trip summaries and cleaning, and
spatial clustering of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import geo
from rivulet.functions.json_text import json_object
from rivulet.session import scratch_path
from rivulet.sources.files import parse_csv_lines, read_table
from rivulet.sources.geojson import write_geojson_zones


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def extract_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_points(trips(spark, data_dir))


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_departures(trips(spark, data_dir))


def zone_outer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone polygon with its outline; holes dropped."""
    return geo.outer_rings(zones(spark, data_dir)).select(
        "location_id", "zone", "borough", "polygon_index", "ring", "n_points")


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station points left-joined to the zones that contain or touch them."""
    pts = extract_stations(spark, data_dir)
    rings = geo.outer_rings(zones(spark, data_dir))
    return geo.point_in_polygon_join(pts, rings).select("id", "lat", "lng", "location_id", "zone")


def departures_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip departures per zone; trips outside every zone under a null zone.

    Trips are first counted per start point, so the polygon tests run once
    per distinct point, not once per trip.
    """
    t = trips(spark, data_dir)
    per_point = (t.groupBy(F.col("start_station_longitude").alias("lng"), F.col("start_station_latitude").alias("lat"))
                 .agg(F.count(F.lit(1)).alias("n")))
    rings = geo.outer_rings(zones(spark, data_dir))
    located = geo.point_in_polygon_join(per_point, rings)
    return located.groupBy("location_id", "zone").agg(F.sum("n").alias("count"))


def station_first_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station point with the one zone strictly around it, the lowest zone number if there are several."""
    rings = geo.outer_rings(zones(spark, data_dir))
    located = geo.point_in_polygon_join(extract_stations(spark, data_dir), rings, mode="first_strict",
                                        order=[F.length("location_id"), "location_id"])
    return located.select("id", "lat", "lng", "location_id", "zone")


def zone_station_map(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every zone with its number of station points, also written to ``output`` as a GeoJSON map layer."""
    counts = (station_zones(spark, data_dir).where(F.col("location_id").isNotNull())
              .groupBy("location_id").agg(F.count(F.lit(1)).alias("stations")))
    layer = zones(spark, data_dir).join(counts, "location_id", "left").select(
        "location_id", "zone", "borough", F.coalesce("stations", F.lit(0)).cast("long").alias("stations"), "coordinates")
    write_geojson_zones(layer, output or scratch_path(spark, "zone-stations"))
    return layer.drop("coordinates")


def trip_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and the lower median of trip durations.

    The median is an actual value of the column: the smallest duration with
    at least half of the rows at or below it.
    """
    d = trips(spark, data_dir).select("tripduration")
    return d.agg(
        F.count("tripduration").alias("count"), F.avg("tripduration").alias("mean"),
        F.stddev_samp("tripduration").alias("stddev"), F.min("tripduration").alias("min"),
        F.max("tripduration").alias("max"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY tripduration)").cast("int").alias("median"))


POST_FIELDS = ("id long, text string, extended_tweet struct<full_text string>, "
               "coordinates struct<coordinates array<double>>")


def posts(records: DataFrame) -> DataFrame:
    """Parsed posts: ``(id, lng, lat, text)``; text is the full text of a truncated post."""
    j = json_object(F.col("value"), POST_FIELDS)
    p = records.where(F.col("topic") == "posts").select(j.alias("j"))
    c = F.col("j.coordinates.coordinates")
    return p.select(F.col("j.id").alias("id"),
                    F.when(F.size(c) == 2, c[0]).alias("lng"), F.when(F.size(c) == 2, c[1]).alias("lat"),
                    F.coalesce(F.col("j.extended_tweet.full_text"), F.col("j.text")).alias("text"))


def posts_in_bounding_box(spark: SparkSession, data_dir: str, west: float = 0.0, south: float = 45.0,
                          east: float = 15.0, north: float = 55.0) -> DataFrame:
    """Posts located inside a longitude-latitude box (bounds included), with their text."""
    p = posts(read_table(spark, data_dir, "topic_records", ["topic", "value"]))
    return geo.filter_bounding_box(p.where(F.col("text").isNotNull()), west, south, east, north)


def station_clusters(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 10, seed: int = 1) -> DataFrame:
    """k-means over station positions; each station with its cluster and centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    pts = station_departures(spark, data_dir).select("id", "lat", "lng")
    vec = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(pts)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    cdf = spark.createDataFrame(centers, "cluster int, center_lat double, center_lng double")
    assigned = model.transform(vec).select("id", "lat", "lng", F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(cdf), "cluster").select("id", "lat", "lng", "cluster", "center_lat", "center_lng")


TRIP_COLUMNS = ["tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
                "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
                "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender"]


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without exact repeats; empty user type as 'Unknown'; unknown birth year as 0."""
    t = trips(spark, data_dir).select(*TRIP_COLUMNS).dropDuplicates()
    return t.withColumns({
        "usertype": F.when(F.col("usertype") == "", F.lit("Unknown")).otherwise(F.col("usertype")),
        "birth_year": F.coalesce("birth_year", F.lit(0)),
    }).select(*TRIP_COLUMNS)


TRIP_FILE_SCHEMA = ("tripduration int, starttime timestamp, stoptime timestamp, start_station_id long, "
                    "start_station_name string, start_station_latitude double, start_station_longitude double, "
                    "end_station_id long, end_station_name string, end_station_latitude double, "
                    "end_station_longitude double, bikeid long, usertype string, birth_year int, gender int")


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips from the lines of monthly CSV files.

    Headers, lines with missing or unreadable fields and the extra columns of
    newer files are left out; times are UTC.
    """
    lines = read_table(spark, data_dir, "trip_lines", ["line_no", "value"]).where("line_no > 1")
    return parse_csv_lines(lines, TRIP_FILE_SCHEMA, null_tokens=("", "null"))


def run_clean_trips(spark: SparkSession, data_dir: str, output_path: str) -> None:
    clean_trips(spark, data_dir).write.mode("overwrite").parquet(output_path)


def rider_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user type: trips, trips with a known age, and mean age in years."""
    from rivulet.functions.scalars import utc_year
    age = utc_year(F.col("starttime")) - F.col("birth_year")
    return (trips(spark, data_dir).groupBy("usertype")
            .agg(F.count(F.lit(1)).alias("trips"), F.count(age).alias("with_age"), F.avg(age).alias("mean_age")))


# ---------------------------------------------------------------------------
# DuckDB SQL over views ``trips``, ``zones`` and ``topic_records``.

EXTRACT_STATIONS_SQL = """
SELECT DISTINCT start_station_id AS id, start_station_latitude AS lat, start_station_longitude AS lng FROM trips
UNION
SELECT DISTINCT end_station_id, end_station_latitude, end_station_longitude FROM trips
"""

STATION_DEPARTURES_SQL = """
SELECT start_station_id AS id,
       min({'lat': start_station_latitude, 'lng': start_station_longitude}).lat AS lat,
       min({'lat': start_station_latitude, 'lng': start_station_longitude}).lng AS lng,
       count(*) AS count
FROM trips GROUP BY start_station_id
"""

ZONE_OUTER_RINGS_SQL = """
SELECT location_id, zone, borough, CAST(i - 1 AS INTEGER) AS polygon_index,
       list_transform(coordinates[i][1], lambda p: {'x': p[1], 'y': p[2]}) AS ring,
       CAST(len(coordinates[i][1]) AS INTEGER) AS n_points
FROM (SELECT *, unnest(range(1, len(coordinates) + 1)) AS i FROM zones)
"""

# Zone outlines, and the planar contains-or-touches test of point (px, py).
_RINGS_SQL = """
SELECT location_id, zone, coordinates[i][1] AS ring
FROM (SELECT *, unnest(range(1, len(coordinates) + 1)) AS i FROM zones)
"""

_EDGE_SQL = """
  list_bool_or(list_transform(range(1, len(ring)), lambda k:
      (ring[k + 1][1] - ring[k][1]) * (py - ring[k][2]) - (ring[k + 1][2] - ring[k][2]) * (px - ring[k][1]) = 0
      AND px BETWEEN least(ring[k][1], ring[k + 1][1]) AND greatest(ring[k][1], ring[k + 1][1])
      AND py BETWEEN least(ring[k][2], ring[k + 1][2]) AND greatest(ring[k][2], ring[k + 1][2])))"""

_PIP_SQL = f"""({_EDGE_SQL}
  OR list_sum(list_transform(range(1, len(ring)), lambda k:
      CASE WHEN (ring[k][2] > py) <> (ring[k + 1][2] > py)
                AND px < (ring[k + 1][1] - ring[k][1]) * (py - ring[k][2]) / (ring[k + 1][2] - ring[k][2]) + ring[k][1]
           THEN 1 ELSE 0 END)) % 2 = 1)"""

STATION_ZONES_SQL = f"""
WITH p AS ({EXTRACT_STATIONS_SQL}),
r AS ({_RINGS_SQL}),
m AS (SELECT DISTINCT px, py, location_id, zone FROM (SELECT DISTINCT lng AS px, lat AS py FROM p), r
      WHERE {_PIP_SQL})
SELECT p.id, p.lat, p.lng, m.location_id, m.zone FROM p LEFT JOIN m ON m.px = p.lng AND m.py = p.lat
"""

DEPARTURES_PER_ZONE_SQL = f"""
WITH t AS (SELECT start_station_longitude AS lng, start_station_latitude AS lat FROM trips),
r AS ({_RINGS_SQL}),
m AS (SELECT DISTINCT px, py, location_id, zone FROM (SELECT DISTINCT lng AS px, lat AS py FROM t), r
      WHERE {_PIP_SQL})
SELECT m.location_id, m.zone, count(*) AS count FROM t LEFT JOIN m ON m.px = t.lng AND m.py = t.lat
GROUP BY m.location_id, m.zone
"""

TRIP_DURATION_SUMMARY_SQL = """
SELECT count(tripduration) AS count, avg(tripduration) AS mean, stddev_samp(tripduration) AS stddev,
       min(tripduration) AS min, max(tripduration) AS max,
       CAST(quantile_disc(tripduration, 0.5) AS INTEGER) AS median
FROM trips
"""

POSTS_IN_BOUNDING_BOX_SQL = """
WITH v AS (SELECT value FROM topic_records WHERE topic = 'posts' AND json_valid(value)),
p AS (SELECT CAST(value ->> '$.id' AS BIGINT) AS id,
             CAST(json_extract(value, '$.coordinates.coordinates[0]') AS DOUBLE) AS lng,
             CAST(json_extract(value, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat,
             coalesce(value ->> '$.extended_tweet.full_text', value ->> '$.text') AS text
      FROM v WHERE json_type(value) = 'OBJECT')
SELECT id, lng, lat, text FROM p
WHERE text IS NOT NULL AND lng BETWEEN 0 AND 15 AND lat BETWEEN 45 AND 55
"""

CLEAN_TRIPS_SQL = """
SELECT tripduration, starttime, stoptime, start_station_id, start_station_name, start_station_latitude,
       start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       bikeid, CASE WHEN usertype = '' THEN 'Unknown' ELSE usertype END AS usertype,
       coalesce(birth_year, 0) AS birth_year, gender
FROM (SELECT DISTINCT * FROM trips)
"""

RIDER_AGE_STATS_SQL = """
SELECT usertype, count(*) AS trips, count(year(starttime) - birth_year) AS with_age,
       avg(year(starttime) - birth_year) AS mean_age
FROM trips GROUP BY usertype
"""

STATION_FIRST_ZONE_SQL = f"""
WITH p AS ({EXTRACT_STATIONS_SQL}),
r AS ({_RINGS_SQL}),
m AS (SELECT px, py, arg_min({{'location_id': location_id, 'zone': zone}}, CAST(location_id AS INTEGER)) AS z
      FROM (SELECT DISTINCT lng AS px, lat AS py FROM p), r WHERE {_PIP_SQL} AND NOT {_EDGE_SQL} GROUP BY px, py)
SELECT p.id, p.lat, p.lng, m.z.location_id AS location_id, m.z.zone AS zone
FROM p LEFT JOIN m ON m.px = p.lng AND m.py = p.lat
"""

ZONE_STATION_MAP_SQL = f"""
SELECT z.location_id, z.zone, z.borough, count(s.id) AS stations
FROM zones z LEFT JOIN ({STATION_ZONES_SQL}) s ON s.location_id = z.location_id GROUP BY ALL
"""
