"""Triangles must be the same however many parts the points are dealt into."""

import numpy as np
import pandas as pd
import pytest

from wayfarer.operators import graph as G
from wayfarer.plans import jobs


@pytest.mark.parametrize("task_edges", [10**6, 150])
def test_triangles_equal_matrix_products(spark, task_edges):
    r = np.random.default_rng(1)
    edges = np.unique(np.sort(r.integers(0, 60, (700, 2)), axis=1), axis=0)
    edges = edges[edges[:, 0] != edges[:, 1]]
    joined = np.zeros((60, 60), int)
    joined[edges[:, 0], edges[:, 1]] = joined[edges[:, 1], edges[:, 0]] = 1
    found = G.triangle_counts(spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"])), task_edges)
    assert {x.id: x.tri for x in found.collect()} == {i: t for i, t in enumerate(np.diag(joined @ joined @ joined) // 2) if t}


def test_a_trip_graph_without_edges_has_points(spark):
    rows = spark.createDataFrame([(1, "a", "a"), (2, "b", None)], "sid long, o string, d string")
    assert {tuple(x) for x in G.clustering_coefficient(rows).collect()} == {("a", 0.0), ("b", 0.0)}


def test_sessions_read_points_from_a_stored_table(spark, sf0001):
    plan = jobs.attach_node_features(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Deduplicate" not in plan
