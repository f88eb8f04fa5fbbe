"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.joins import salted_join

TASK_LINKS = 250_000


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that have the same connected components."""
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, roots = find_local_components(
            edges["child"].to_numpy(), edges["parent"].to_numpy()
        )
        is_child = nodes != roots
        yield pa.record_batch([nodes[is_child], roots[is_child]], schema=edges.schema)


def _get_min_parents(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(name)).agg(
        F.min("parent").alias("lowest")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each child to its grandparents, then link each child's parents to the smallest of them."""
    compressed = salted_join(edges, _get_min_parents(edges, "parent"), "parent")
    compressed = compressed.selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    ).distinct()
    merged = salted_join(compressed, _get_min_parents(compressed, "child"), "child")
    return merged.selectExpr(
        "if(parent = lowest, child, parent) child", "lowest parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    roles = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    is_unconverged = F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    return roles.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``root``.

    The edge endpoints ``a`` and ``b`` may be numbers or strings. The algorithm alternates large-star
    and small-star steps (Kiveris et al. 2014), so the iteration count is logarithmic in path length.
    A high-degree node's neighbours are never collected in one task: minima are pre-aggregated before
    each shuffle, and joins are salted. Once at most ``TASK_LINKS`` edges remain, a single task
    finishes the computation. Each iteration's table is deleted after the next has been written.
    """
    next_edges = links.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    next_edges = next_edges.filter("child != parent")
    with ExitStack() as temp_tables:
        while True:
            with temp_tables.pop_all():
                edges = temp_tables.enter_context(
                    storage.materialized(next_edges, "edges")
                )
            if edges.count() <= TASK_LINKS:
                edges = edges.coalesce(1).mapInArrow(_contract_edges, edges.schema)
                break
            if _is_star_forest(edges):
                break
            next_edges = _compress_paths(edges)
        members = edges.selectExpr(
            "explode(array(child, parent)) AS node", "parent AS root"
        )
        return storage.materialize(members.distinct(), "components")
