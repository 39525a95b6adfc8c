"""GeoJSON feature collections as zone tables, and the way back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_COLLECTION_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))


def read_geojson_zones(spark: SparkSession, path: str, properties=("location_id", "zone", "borough")) -> DataFrame:
    """One row per feature: chosen properties and ``coordinates`` as a multipolygon.

    Each file is one multi-line JSON document. Polygon geometries are
    wrapped into one-polygon multipolygons, so every row has the same shape.
    """
    doc = spark.read.schema(FEATURE_COLLECTION_SCHEMA).option("multiLine", "true").json(path)
    feats = doc.select(F.explode("features").alias("f"))
    geom = F.col("f.geometry")
    coords = (F.when(geom["type"] == "MultiPolygon", F.from_json(geom["coordinates"], MULTIPOLYGON))
              .when(geom["type"] == "Polygon", F.array(F.from_json(geom["coordinates"], POLYGON))))
    return feats.select(*[F.col("f.properties").getItem(p).alias(p) for p in properties], coords.alias("coordinates"))


def write_geojson_zones(zones: DataFrame, path: str, coordinates: str = "coordinates") -> None:
    """Write zones as one feature collection: multipolygons with all other columns as properties.

    A collection is a single JSON document, so one task writes it, feature by feature.
    """
    names = [c for c in zones.columns if c != coordinates]
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct(*names).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col(coordinates).alias("coordinates")).alias("geometry")),
        {"ignoreNullFields": "false"})
    place = F.row_number().over(Window.orderBy(*names))
    features = zones.select(place.alias("place"), F.concat(F.when(place > 1, ",").otherwise(""), feature).alias("value"))
    frame = zones.sparkSession.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2**31 - 1, "]}")], "place int, value string")
    features.union(frame).coalesce(1).sortWithinPartitions("place").select("value").write.mode("overwrite").text(path)
