"""Route-graph jobs: DuckDB SQL on the shared tables and known answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import graph as G
from rivulet.plans import routes as P
from tests.compare import assert_same

CASES = [
    (P.reachable_airports, P.REACHABLE_AIRPORTS_SQL),
    (P.route_graph, P.ROUTE_GRAPH_SQL),
    (P.route_triplets, P.ROUTE_TRIPLETS_SQL),
    (P.airport_in_degrees, P.AIRPORT_IN_DEGREES_SQL),
    (P.airport_out_degrees, P.AIRPORT_OUT_DEGREES_SQL),
    (P.airport_pagerank, P.AIRPORT_PAGERANK_SQL),
    (P.hub_ranking, P.HUB_RANKING_SQL),
    (P.two_hop_routes, P.TWO_HOP_ROUTES_SQL),
    (P.shortest_route_paths, P.SHORTEST_ROUTE_PATHS_SQL),
    (P.airport_route_lists, P.AIRPORT_ROUTE_LISTS_SQL),
    (P.routes_missing_airports, P.ROUTES_MISSING_AIRPORTS_SQL),
    (P.airports_with_departures, P.AIRPORTS_WITH_DEPARTURES_SQL),
    (P.airport_roles, P.AIRPORT_ROLES_SQL),
    (P.enrich_routes, P.ENRICH_ROUTES_SQL),
    (P.enrich_routes_summary, P.ENRICH_ROUTES_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql, digits=9)


def _graph(spark, edges):
    e = spark.createDataFrame(edges, "src long, dst long")
    ids = sorted({x for pair in edges for x in pair})
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    return v, e


def test_pagerank_known_answer(spark):
    # Parallel edge 1->2, self-loop 2->2, vertex 4 has no outgoing edge, 5 no incoming edge.
    v, e = _graph(spark, [(1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (3, 1), (3, 4), (5, 1)])
    got = {r.id: r.pagerank for r in G.pagerank(v, e).collect()}
    assert got == pytest.approx({1: 0.995876, 2: 1.661716, 3: 1.328424, 4: 0.832898, 5: 0.181086}, abs=1e-5)
    assert sum(got.values()) == pytest.approx(5.0)


def test_all_shortest_paths_with_parallel_edges(spark):
    v, e = _graph(spark, [(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (1, 5), (5, 1)])
    got = sorted((tuple(r.path), r.legs, r.edge_choices) for r in G.shortest_paths(e, 1, 4).collect())
    assert got == [((1, 2, 4), 2, 2), ((1, 3, 4), 2, 1)]
    assert G.shortest_paths(e, 1, 1).count() == 0
    assert G.shortest_paths(e, 4, 2, max_len=2).count() == 0
    assert [tuple(r.path) for r in G.shortest_paths(e, 4, 2, max_len=3).collect()] == [(4, 5, 1, 2)]


def test_adjacency_lists_fill_missing_side(spark):
    _, e = _graph(spark, [(1, 2), (1, 2), (3, 1)])
    got = {r.id: (r.out_dsts, r.in_srcs) for r in G.adjacency_lists(e).collect()}
    assert got == {1: ([2, 2], [3]), 2: ([], [1, 1]), 3: ([1], [])}


def test_shortest_paths_edge_filter(spark):
    e = spark.createDataFrame([(1, 2, "A"), (2, 4, "A"), (1, 3, "B"), (3, 4, "B"), (1, 4, "C")],
                              "src long, dst long, airline string")
    assert [tuple(r.path) for r in G.shortest_paths(e, 1, 4).collect()] == [(1, 4)]
    got = sorted(tuple(r.path) for r in G.shortest_paths(e, 1, 4, edge_filter=F.col("airline") != "C").collect())
    assert got == [(1, 2, 4), (1, 3, 4)]
