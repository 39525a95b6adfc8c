"""Airport and route jobs: the route graph, its degrees and PageRank, paths,
and data-quality checks over the ``airports`` and ``routes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import graph as G
from rivulet.sources.files import read_table


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def graph_edges(spark: SparkSession, data_dir: str, extra=("airline",)) -> DataFrame:
    """One edge per non-stop route row whose two airport ids are both known."""
    ids = airports(spark, data_dir).select("airport_id")
    r = routes(spark, data_dir).where((F.col("stops") == 0) & F.col("src_airport_id").isNotNull()
                                      & F.col("dst_airport_id").isNotNull())
    r = (r.join(ids.withColumnRenamed("airport_id", "src_airport_id"), "src_airport_id", "left_semi")
         .join(ids.withColumnRenamed("airport_id", "dst_airport_id"), "dst_airport_id", "left_semi"))
    return r.select(F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst"), *extra)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports(spark, data_dir).withColumnRenamed("airport_id", "id")


def route_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table ``(src, dst, airline)``; parallel and repeated edges kept."""
    return graph_edges(spark, data_dir)


def run_route_graph(spark: SparkSession, data_dir: str, vertices_path: str, edges_path: str) -> None:
    """Write the vertex and edge tables for later graph jobs."""
    graph_vertices(spark, data_dir).write.mode("overwrite").parquet(vertices_path)
    graph_edges(spark, data_dir).write.mode("overwrite").parquet(edges_path)


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = G.triplets(graph_vertices(spark, data_dir), graph_edges(spark, data_dir))
    return t.select("src", "dst", "airline", "src_name", "src_country", "dst_name", "dst_country")


def airport_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.in_degrees(graph_edges(spark, data_dir))


def airport_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.out_degrees(graph_edges(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str, reset: float = 0.1, iterations: int = 5) -> DataFrame:
    return G.pagerank(graph_vertices(spark, data_dir), graph_edges(spark, data_dir), reset, iterations)


def hub_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` PageRank among airports with both incoming and outgoing edges."""
    e = graph_edges(spark, data_dir)
    pr = G.pagerank(graph_vertices(spark, data_dir), e)
    names = airports(spark, data_dir).select(F.col("airport_id").alias("id"), "name")
    ranked = pr.join(G.in_degrees(e), "id").join(G.out_degrees(e), "id").join(names, "id")
    return (ranked.orderBy(F.desc("pagerank"), F.asc("id")).limit(k)
            .select("id", "name", "pagerank", "inDegree", "outDegree"))


def two_hop_routes(spark: SparkSession, data_dir: str, a: int = 1, c: int = 2,
                   first_airlines=(10, 11)) -> DataFrame:
    """One-transfer connections a -> b -> c with the first leg on given airline ids."""
    e = graph_edges(spark, data_dir, extra=("airline", "airline_id"))
    first = (F.col("src") == a) & F.col("airline_id").isin(*first_airlines)
    second = F.col("dst") == c
    p = G.two_hop_paths(e, first, second, carry=("airline",))
    return p.select("a", "b", "c", "airline_ab", "airline_bc")


def shortest_route_paths(spark: SparkSession, data_dir: str, source: int = 26, target: int = 40,
                         max_len: int = 20) -> DataFrame:
    return G.shortest_paths(graph_edges(spark, data_dir), source, target, max_len)


def reachable_airports(spark: SparkSession, data_dir: str, origin: int = 1) -> DataFrame:
    """Every airport that non-stop flights from ``origin`` lead to, with the fewest flights needed.

    The origin itself has 0 legs; an unknown origin gives no rows.
    """
    found = G.reachable(graph_edges(spark, data_dir), origin)
    return graph_vertices(spark, data_dir).join(found, "id").select("id", "name", "country", "legs")


def airport_route_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing destinations and incoming sources per airport id, any number of stops."""
    r = routes(spark, data_dir).where(F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull())
    return G.adjacency_lists(r.select(F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst")))


ROUTE_COLUMNS = ["airline", "airline_id", "src_airport", "src_airport_id", "dst_airport", "dst_airport_id",
                 "codeshare", "stops", "equipment"]


def routes_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose source or destination id is null or not a known airport."""
    ids = airports(spark, data_dir).select("airport_id").distinct()
    s = ids.select(F.col("airport_id").alias("src_airport_id"), F.lit(True).alias("src_known"))
    d = ids.select(F.col("airport_id").alias("dst_airport_id"), F.lit(True).alias("dst_known"))
    r = routes(spark, data_dir).join(s, "src_airport_id", "left").join(d, "dst_airport_id", "left")
    r = r.select(*ROUTE_COLUMNS, F.coalesce("src_known", F.lit(False)).alias("src_known"),
                 F.coalesce("dst_known", F.lit(False)).alias("dst_known"))
    return r.where(~(F.col("src_known") & F.col("dst_known")))


def airports_with_departures(spark: SparkSession, data_dir: str, pattern: str = "international") -> DataFrame:
    """Airports with at least one departing route, flagged when the name contains ``pattern``."""
    src = routes(spark, data_dir).select(F.col("src_airport_id").alias("airport_id"))
    a = airports(spark, data_dir).join(src, "airport_id", "left_semi")
    match = F.coalesce(F.lower("name").contains(pattern.lower()), F.lit(False))
    return a.select("airport_id", "name", "country", match.alias("name_match"))


def airport_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """'both', 'src_only' or 'dst_only' per airport id, by set operations on route ends."""
    r = routes(spark, data_dir)
    s = r.where(F.col("src_airport_id").isNotNull()).select(F.col("src_airport_id").alias("id"))
    d = r.where(F.col("dst_airport_id").isNotNull()).select(F.col("dst_airport_id").alias("id"))
    both = s.intersect(d).withColumn("role", F.lit("both"))
    src_only = s.subtract(d).withColumn("role", F.lit("src_only"))
    dst_only = d.subtract(s).withColumn("role", F.lit("dst_only"))
    return both.unionByName(src_only).unionByName(dst_only)


def enrich_routes(spark: SparkSession, data_dir: str, origin: int = 1) -> DataFrame:
    """Distinct non-stop destinations of one origin with both ends' coordinates."""
    a = airports(spark, data_dir)
    dsts = (routes(spark, data_dir).where((F.col("stops") == 0) & (F.col("src_airport_id") == origin)
                                          & F.col("dst_airport_id").isNotNull())
            .select("dst_airport_id").distinct())
    src = a.where(F.col("airport_id") == origin).select(F.col("lat").alias("src_lat"), F.col("lng").alias("src_lng"),
                                                        F.lit(origin).cast("long").alias("origin"))
    dst = a.select(F.col("airport_id").alias("dst_airport_id"), F.col("city").alias("dst_city"),
                   F.col("country").alias("dst_country"), F.col("lat").alias("dst_lat"), F.col("lng").alias("dst_lng"))
    out = dsts.join(dst, "dst_airport_id").withColumn("origin", F.lit(origin).cast("long")).join(src, "origin")
    return out.select("dst_airport_id", "dst_city", "dst_country", "src_lat", "src_lng", "dst_lat", "dst_lng")


def enrich_routes_summary(spark: SparkSession, data_dir: str, origin: int = 1) -> DataFrame:
    """Route count and distinct destination countries of one origin."""
    e = enrich_routes(spark, data_dir, origin)
    return e.agg(F.count(F.lit(1)).alias("routes"), F.count_distinct("dst_country").alias("countries"))


# ---------------------------------------------------------------------------
# DuckDB SQL over views ``airports`` and ``routes``.

EDGES_SQL = """
SELECT r.src_airport_id AS src, r.dst_airport_id AS dst, r.airline, r.airline_id FROM routes r
WHERE r.stops = 0 AND r.src_airport_id IN (SELECT airport_id FROM airports)
  AND r.dst_airport_id IN (SELECT airport_id FROM airports)
"""

ROUTE_GRAPH_SQL = f"SELECT src, dst, airline FROM ({EDGES_SQL})"

ROUTE_TRIPLETS_SQL = f"""
SELECT e.src, e.dst, e.airline, s.name AS src_name, s.country AS src_country, d.name AS dst_name, d.country AS dst_country
FROM ({EDGES_SQL}) e JOIN airports s ON s.airport_id = e.src JOIN airports d ON d.airport_id = e.dst
"""

AIRPORT_IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS inDegree FROM ({EDGES_SQL}) GROUP BY dst"
AIRPORT_OUT_DEGREES_SQL = f"SELECT src AS id, count(*) AS outDegree FROM ({EDGES_SQL}) GROUP BY src"

TWO_HOP_ROUTES_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c, e1.airline AS airline_ab, e2.airline AS airline_bc
FROM e e1 JOIN e e2 ON e1.dst = e2.src
WHERE e1.src = 1 AND e1.airline_id IN (10, 11) AND e2.dst = 2
"""

AIRPORT_ROUTE_LISTS_SQL = """
WITH r AS (SELECT src_airport_id AS src, dst_airport_id AS dst FROM routes
           WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL),
o AS (SELECT src AS id, list(dst ORDER BY dst) AS out_dsts FROM r GROUP BY src),
i AS (SELECT dst AS id, list(src ORDER BY src) AS in_srcs FROM r GROUP BY dst)
SELECT coalesce(o.id, i.id) AS id, coalesce(o.out_dsts, []) AS out_dsts, coalesce(i.in_srcs, []) AS in_srcs
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

ROUTES_MISSING_AIRPORTS_SQL = """
SELECT * FROM (
  SELECT r.*,
         r.src_airport_id IS NOT NULL AND r.src_airport_id IN (SELECT airport_id FROM airports) AS src_known,
         r.dst_airport_id IS NOT NULL AND r.dst_airport_id IN (SELECT airport_id FROM airports) AS dst_known
  FROM routes r) WHERE NOT (src_known AND dst_known)
"""

AIRPORTS_WITH_DEPARTURES_SQL = """
SELECT airport_id, name, country, coalesce(contains(lower(name), 'international'), false) AS name_match
FROM airports WHERE airport_id IN (SELECT src_airport_id FROM routes)
"""

AIRPORT_ROLES_SQL = """
WITH s AS (SELECT DISTINCT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL),
d AS (SELECT DISTINCT dst_airport_id AS id FROM routes WHERE dst_airport_id IS NOT NULL)
SELECT id, 'both' AS role FROM (SELECT id FROM s INTERSECT SELECT id FROM d)
UNION ALL SELECT id, 'src_only' FROM (SELECT id FROM s EXCEPT SELECT id FROM d)
UNION ALL SELECT id, 'dst_only' FROM (SELECT id FROM d EXCEPT SELECT id FROM s)
"""

ENRICH_ROUTES_SQL = """
WITH d AS (SELECT DISTINCT dst_airport_id FROM routes
           WHERE stops = 0 AND src_airport_id = 1 AND dst_airport_id IS NOT NULL)
SELECT d.dst_airport_id, a.city AS dst_city, a.country AS dst_country, o.lat AS src_lat, o.lng AS src_lng,
       a.lat AS dst_lat, a.lng AS dst_lng
FROM d JOIN airports a ON a.airport_id = d.dst_airport_id JOIN airports o ON o.airport_id = 1
"""

ENRICH_ROUTES_SUMMARY_SQL = f"""
SELECT count(*) AS routes, count(DISTINCT dst_country) AS countries FROM ({ENRICH_ROUTES_SQL})
"""

# PageRank: five rounds unrolled, then rescaled to sum to the vertex count.
def _pagerank_sql(rounds: int = 5, reset: float = 0.1) -> str:
    parts = [f"""WITH e AS ({EDGES_SQL}),
v AS (SELECT airport_id AS id FROM airports),
w AS (SELECT e.src, e.dst, count(*) / any_value(o.deg) AS w FROM e
      JOIN (SELECT src, count(*) AS deg FROM e GROUP BY src) o ON o.src = e.src GROUP BY e.src, e.dst),
r0 AS (SELECT id, 1.0::DOUBLE AS pr FROM v)"""]
    for i in range(1, rounds + 1):
        parts.append(f""",
r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0) AS pr FROM v LEFT JOIN
        (SELECT w.dst AS id, sum(w.w * r.pr) AS s FROM w JOIN r{i - 1} r ON r.id = w.src GROUP BY w.dst) c
        ON c.id = v.id)""")
    parts.append(f"""
SELECT id, pr * (SELECT count(*) FROM r{rounds}) / (SELECT sum(pr) FROM r{rounds}) AS pagerank FROM r{rounds}""")
    return "".join(parts)


AIRPORT_PAGERANK_SQL = _pagerank_sql()

HUB_RANKING_SQL = f"""
WITH p AS ({AIRPORT_PAGERANK_SQL}),
i AS ({AIRPORT_IN_DEGREES_SQL}),
o AS ({AIRPORT_OUT_DEGREES_SQL})
SELECT p.id, a.name, p.pagerank, i.inDegree, o.outDegree
FROM p JOIN i ON i.id = p.id JOIN o ON o.id = p.id JOIN airports a ON a.airport_id = p.id
ORDER BY p.pagerank DESC, p.id LIMIT 10
"""

# All shortest paths: breadth-first levels of vertices, then paths along them,
# unrolled to the maximum length.
def _shortest_paths_sql(source: int = 26, target: int = 40, max_len: int = 20) -> str:
    q = [f"""WITH e AS (SELECT src, dst, count(*) AS mult FROM ({EDGES_SQL}) WHERE src <> dst GROUP BY src, dst),
l0 AS (SELECT {source}::BIGINT AS v),
v0 AS (SELECT v FROM l0)"""]
    for k in range(1, max_len + 1):
        q.append(f""",
l{k} AS (SELECT DISTINCT e.dst AS v FROM e JOIN l{k - 1} ON e.src = l{k - 1}.v
        WHERE e.dst NOT IN (SELECT v FROM v{k - 1}) AND {target} NOT IN (SELECT v FROM v{k - 1})),
v{k} AS (SELECT v FROM v{k - 1} UNION SELECT v FROM l{k})""")
    hits = " UNION ALL ".join(f"SELECT {k} AS k FROM l{k} WHERE v = {target}" for k in range(1, max_len + 1))
    q.append(f""",
dd AS (SELECT min(k) AS d FROM ({hits})),
p0 AS (SELECT [{source}::BIGINT] AS path, {source}::BIGINT AS last, 1::BIGINT AS c)""")
    for k in range(1, max_len + 1):
        q.append(f""",
p{k} AS (SELECT list_append(p.path, e.dst) AS path, e.dst AS last, p.c * e.mult AS c
        FROM p{k - 1} p JOIN e ON e.src = p.last
        WHERE e.dst IN (SELECT v FROM l{k}) AND {k} <= (SELECT d FROM dd))""")
    finals = " UNION ALL ".join(f"SELECT path, {k} AS legs, c FROM p{k} WHERE last = {target}"
                                for k in range(1, max_len + 1))
    q.append(f"""
SELECT path, CAST(legs AS INTEGER) AS legs, c AS edge_choices FROM ({finals})
WHERE {source} <> {target}""")
    return "".join(q)


SHORTEST_ROUTE_PATHS_SQL = _shortest_paths_sql()

REACHABLE_AIRPORTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src_airport_id AS src, dst_airport_id AS dst FROM routes
                     WHERE stops = 0 AND src_airport_id IN (SELECT airport_id FROM airports)
                       AND dst_airport_id IN (SELECT airport_id FROM airports)),
w AS (SELECT airport_id AS id, 0 AS legs FROM airports WHERE airport_id = 1
      UNION SELECT e.dst, w.legs + 1 FROM w JOIN e ON e.src = w.id WHERE w.legs < (SELECT least(count(*), 40) FROM airports))
SELECT a.airport_id AS id, a.name, a.country, CAST(min(w.legs) AS INTEGER) AS legs
FROM w JOIN airports a ON a.airport_id = w.id GROUP BY ALL
"""
