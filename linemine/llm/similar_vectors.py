"""Cluster near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated into one weighted node. Each node is assigned to its nearest cell
(its home cell) and probes the next nearest cells, where it is compared with their resident nodes.
A node only probes cells with a higher id than its home cell, so no pair is counted twice. A probe
carries an id and a 16-byte binary code. Full vectors are fetched for exact comparison only for
nodes that pass a Hamming distance prefilter on those codes.

Pairs are never materialized: a tile returns each node's link count and one representative edge.
In a dense cell, the *core* is the set of nodes within half the threshold angle of an anchor. They
are all linked by the triangle inequality, so their links are counted without pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm.multi_index import (
    MultiIndex,
    hamming_radius,
    fit_multi_index,
    normalize_rows,
)
from linemine.llm.tiles import TileSide, compare_in_tiles
from linemine.operators.graph import connected_components, find_local_components
from linemine.operators.joins import lookup, measured

_VALID_VECTOR_FILTER = """node IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
# Ratio of rows per side in a tile of binary codes to rows per side in a tile of vectors.
_CODES_PER_VECTOR = 8
_CODE_ROWS = 64


def _materialize(df: DataFrame) -> DataFrame:
    return storage.materialize(df, "similar-vectors")


def _dot(a: str, b: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({a}, {b}, (x, y) -> 1D * x * y), 0D, (sum, x) -> sum + x)"
    )


def _fit_index(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int, tile: int
) -> MultiIndex:
    """Fit the index on a sample, sized so the largest label has about half a tile per cell."""
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample_ids = nodes.select("node").orderBy(F.xxhash64("node")).limit(sample_rows)
    sample = nodes.join(F.broadcast(sample_ids), "node").select(
        "vector", F.xxhash64("node").alias("h")
    )
    vectors = sample.toArrow().sort_by("h")["vector"].combine_chunks()
    return fit_multi_index(
        vectors, max(4, math.isqrt(2 * max_label_count // tile) + 1), threshold, recall
    )


def _assign_cells(nodes: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Return one row per node and home or probed cell. A ``group`` is a cell within a label."""
    exploded = nodes.selectExpr(
        "*", "explode(filter(cells, cell -> cell >= cells[0])) AS cell"
    )
    group_expr = "struct(label, size(vector) AS width, cell) AS group"
    node_cols = "node", "weight", "vector", "high", "low"
    assignments = exploded.selectExpr(
        group_expr, *node_cols, "cell = cells[0] AS resides"
    )
    anchor = F.min_by("node", F.xxhash64("node")).alias("node")
    cells = (
        assignments.filter("resides")
        .groupBy("group")
        .agg(anchor, F.count("*").alias("residents"))
    )
    anchors = nodes.join(measured(cells.filter(F.col("residents") > tile)), "node")
    with_anchor = lookup(
        assignments, anchors.selectExpr("group", "struct(node, vector) anchor"), "group"
    )
    sq_norms = _dot("vector", "vector"), _dot("anchor.vector", "anchor.vector")
    is_stable = (
        F.col("anchor").isNotNull()
        & (F.least(*sq_norms) > 1e-99)
        & (F.greatest(*sq_norms) < 1e99)
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    is_near_anchor = _dot("vector", "anchor.vector") >= cos_half_angle * F.sqrt(
        sq_norms[0] * sq_norms[1]
    )
    return with_anchor.withColumns(
        {"core": is_stable & is_near_anchor, "anchor": F.col("anchor.node")}
    )


def _link_core_nodes(assignments: DataFrame) -> DataFrame:
    """Return each core ``node`` with its ``links`` within the core and the anchor as ``root``."""
    core = assignments.filter("core").drop("vector")
    weight_sums = F.expr("sum(weight) AS everyone"), F.expr(
        "sum(if(resides, weight, 0)) AS residents"
    )
    with_totals = lookup(core, core.groupBy("group").agg(*weight_sums), "group")
    links_expr = "if(resides, everyone - weight, residents) AS links"
    return with_totals.selectExpr("node", links_expr, "anchor AS root")


def _link_non_core_pairs(
    assignments: DataFrame, nodes: DataFrame, threshold: float, tile: int
) -> DataFrame:
    """Return ``node``, ``links`` and ``root`` for node-resident pairs not entirely in the core."""
    radius = hamming_radius(threshold)
    candidate_cols = ["key", "node", "resides"]

    def prefilter_by_hamming(left: TileSide, right: TileSide) -> list[np.ndarray]:
        left_mask, right_mask = (
            np.zeros(len(side["node"]), bool) for side in (left, right)
        )
        for chunk in (
            slice(start, start + _CODE_ROWS)
            for start in range(0, len(left_mask), _CODE_ROWS)
        ):
            xors = (left[half][chunk, None] ^ right[half] for half in ("high", "low"))
            high_dist, low_dist = (
                np.bitwise_count(xor.view(np.uint64)) for xor in xors
            )
            left_idx, right_idx = np.nonzero(high_dist + low_dist <= radius)
            not_self = left["node"][chunk][left_idx] != right["node"][right_idx]
            left_mask[chunk][left_idx[not_self]] = right_mask[right_idx[not_self]] = (
                True
            )
        columns = [
            np.concatenate((left[name][left_mask], right[name][right_mask]))
            for name in candidate_cols
        ]
        return [*columns, np.arange(len(columns[0])) < left_mask.sum()]

    def compare_by_cosine(left: TileSide, right: TileSide) -> tuple[np.ndarray, ...]:
        x, y = (
            normalize_rows(side["vector"].reshape(len(side["node"]), -1))
            for side in (left, right)
        )
        is_linked = x @ y.T >= threshold
        is_linked &= ~left["resides"][:, None] | (left["node"][:, None] < right["node"])
        left_idx, right_idx = np.nonzero(is_linked)
        src = left["node"][left_idx]
        dst = right["node"][right_idx]
        node_ids, roots = find_local_components(src, dst)
        neighbor_weights = np.concatenate(
            (right["weight"][right_idx], left["weight"][left_idx])
        )
        link_counts = np.bincount(
            np.searchsorted(node_ids, np.concatenate((src, dst))), neighbor_weights
        )
        return node_ids, link_counts.astype(np.int64), roots

    # Compare non-core nodes with all residents, and core nodes only with non-core residents.
    roles = assignments.selectExpr(
        "*",
        """stack(3,
            true, core, true,
            false, false, resides,
            false, true, resides AND NOT core AND anchor IS NOT NULL
        ) AS (is_left, for_core, plays)""",
    )
    codes = roles.filter("plays").withColumn("key", F.xxhash64("group", "for_core"))
    codes = codes.selectExpr("key AS group", "is_left", *candidate_cols, "high", "low")
    candidates = compare_in_tiles(
        codes, prefilter_by_hamming, [*candidate_cols, "side"], tile * _CODES_PER_VECTOR
    ).distinct()
    candidates = _materialize(
        candidates.selectExpr(
            "key group", "side = 1 is_left", "node", "resides = 1 resides"
        )
    )
    candidate_nodes = nodes.join(
        measured(candidates.select("node").distinct()), "node", "left_semi"
    )
    node_attrs = candidate_nodes.select("node", "weight", "vector")
    return compare_in_tiles(
        candidates, compare_by_cosine, ["node", "links", "root"], tile, node_attrs
    )


def _deduplicate_vectors(valid_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``content`` hash, and one ``node`` per hash with its vector and ``weight``.

    Representatives are chosen from ids and hashes alone, so each vector is shuffled only once.
    """
    content_hash = F.array(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))
    one_per_id = valid_df.groupBy("node").agg(
        F.min(F.struct("label", "vector")).alias("own")
    )
    vectors = _materialize(
        one_per_id.select("node", "own.*").withColumn("content", content_hash)
    )
    hash_groups = vectors.groupBy("content").agg(
        F.expr("min(node) first"), F.expr("count(*) weight")
    )
    weighted = lookup(vectors, hash_groups.filter("weight > 1"), "content").fillna(
        1, ["weight"]
    )
    return vectors.select("node", "content"), weighted.filter(
        "first IS NULL OR node = first"
    )


@storage.stored("vector-groups")
def similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    tile: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two ``embedding`` values of the same dimension are linked if their double-precision cosine
    similarity is at least ``threshold`` and their ``within`` column, if given, is equal and not
    null. There are no false positives. The index is fitted on at most ``sample_rows`` vectors to
    reach the target ``recall`` for pairs exactly at the threshold. Recall is higher for more
    similar pairs, and exact duplicates are always found.

    ``component_id`` is the smallest ``vec_id`` in the connected component, and that vector is kept.
    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are
    never linked. Rows that share an id count once, using the smallest valid label and vector.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    label = F.col(within) if within else F.lit(0)
    input_df = embeddings.select(F.col("vec_id").cast("long"), label, "embedding")
    content_hashes, nodes = _deduplicate_vectors(
        input_df.toDF("node", "label", "vector").filter(_VALID_VECTOR_FILTER)
    )
    index = _fit_index(nodes, threshold, recall, sample_rows, tile * _CODES_PER_VECTOR)

    @F.arrow_udf("cells array<long>, high long, low long")
    def encode_vector(vector: pa.Array) -> pa.Array:
        return index.describe(vector)

    nodes = nodes.withColumn("own", encode_vector("vector"))
    nodes = _materialize(nodes.selectExpr("* EXCEPT (own, first)", "own.*"))
    assignments = _assign_cells(nodes, threshold, tile * _CODES_PER_VECTOR)
    edges = _materialize(
        _link_non_core_pairs(assignments, nodes, threshold, tile).union(
            _link_core_nodes(assignments)
        )
    )
    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    link_counts = edges.select("node", "links").union(
        nodes.selectExpr("node", "weight - 1")
    )
    link_totals = (
        link_counts.filter("links > 0")
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    linked = (
        nodes.select("node", "content")
        .join(link_totals, "node")
        .join(components, "node", "left")
    )
    linked = linked.select(
        "content", "n_links", F.coalesce("root", "node").alias("root")
    )
    members = lookup(content_hashes, linked, "content").withColumnRenamed(
        "node", "vec_id"
    )
    return input_df.join(members.dropna(), "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )
