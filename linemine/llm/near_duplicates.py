"""Cluster near-duplicate documents with MinHash LSH.

Documents with identical shingle sets are collapsed into one node. Nodes that share a MinHash band
land in the same bucket, where they are screened by their packed b-bit signatures. The resulting
candidates are verified against their full shingle sets.

Candidate pairs are never materialized. A bucket's members are first compared with one *pivot*,
which connects a cluster of any size with one comparison per member. Only members still in different
components are then compared pairwise, in tiles that emit just enough edges to preserve
connectivity. If many remain, an exact prefix filter partitions them first. Bucket sizes are
therefore never capped, and no edge that affects the components is skipped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm import arrays
from linemine.llm.minhash import SKETCH_SCHEMA, MinHash, intersection_sizes
from linemine.llm.prefix_filter import ROW_COST, build_prefix_groups
from linemine.llm.texts import Terms, select_id_and_text, map_documents, map_texts
from linemine.llm.tiles import TileSide, compare_in_tiles, assign_slices
from linemine.operators.graph import connected_components, find_local_components
from linemine.operators.joins import lookup, measured
from linemine.session import repartition_fixed

# A set of up to this many shingles occupies one tile slot; larger sets occupy several.
_SHINGLES_PER_TILE_SLOT = 1024
_SINGLETON_GROUP = np.iinfo(np.int64).min


def _materialize(df: DataFrame) -> DataFrame:
    return storage.materialize(df, "near-duplicates")


@dataclass(frozen=True)
class _DuplicateLinker:
    """Finds the near-duplicate edges between the ``nodes`` of a corpus."""

    docs: DataFrame
    nodes: DataFrame
    minhash: MinHash
    tile: int

    def screen(self, groups: DataFrame) -> DataFrame:
        """Filter groups to candidate members by estimated similarity.

        A candidate's signature is similar to that of a member on the opposite side of its group
        and in a different component. Candidates are regrouped by ``key``.
        """
        minhash = self.minhash
        output_cols = ["key", "node", "component", "n_shingles"]

        def compare_signatures(left: TileSide, right: TileSide) -> list[np.ndarray]:
            sizes = left["n_shingles"][:, None], right["n_shingles"]
            estimates = minhash.estimate(left["signature"], right["signature"])
            is_candidate = estimates >= minhash.least_estimate
            is_candidate &= minhash.least_shared(*sizes) <= np.minimum(*sizes)
            is_candidate &= left["component"][:, None] != right["component"]
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            columns = [
                np.concatenate((left[name][left_mask], right[name][right_mask]))
                for name in output_cols
            ]
            return [*columns, np.arange(len(columns[0])) < left_mask.sum()]

        signatures = self.nodes.select("node", "n_shingles", "signature")
        candidates = compare_in_tiles(
            groups, compare_signatures, [*output_cols, "side"], self.tile, signatures
        )
        return candidates.distinct().selectExpr(
            "key AS group", *output_cols[1:], "side = 1 AS is_left"
        )

    def full_sets(self, members: DataFrame) -> DataFrame:
        """Compute the shingle ``set`` and its ``size`` for each ``node`` in ``members``."""
        minhash = self.minhash

        def compute_shingle_sets(texts: pa.Array) -> list:
            sets = minhash.sets(texts)
            return [
                sets.sizes,
                arrays.to_list_array(sets.hashes.view(np.int64), sets.offsets),
            ]

        node_ids = measured(members.select("node").distinct())
        texts = (
            select_id_and_text(self.docs)
            .toDF("node", "text")
            .join(node_ids, "node", "left_semi")
        )
        return map_texts(
            texts.distinct(), compute_shingle_sets, "size long, set array<long>"
        )

    def confirm(self, groups: DataFrame) -> DataFrame:
        """Verify left-right pairs by exact similarity; return edges ``a``, ``b`` spanning the matches."""
        minhash = self.minhash
        groups = _materialize(groups)

        def compare_sets(
            left: TileSide, right: TileSide
        ) -> tuple[np.ndarray, np.ndarray]:
            sets = (
                Terms(side["set"], arrays.sizes_to_offsets(side["size"]))
                for side in (left, right)
            )
            min_overlap = minhash.least_shared(left["size"][:, None], right["size"])
            cross_component = left["component"][:, None] != right["component"]
            left_idx, right_idx = np.nonzero(
                cross_component & (intersection_sizes(*sets) >= min_overlap)
            )
            nodes, roots = find_local_components(
                left["node"][left_idx], right["node"][right_idx]
            )
            return nodes[nodes != roots], roots[nodes != roots]

        sets = self.full_sets(groups)
        load_expr = f"greatest(n_shingles / {_SHINGLES_PER_TILE_SLOT}, 1)"
        return compare_in_tiles(
            groups, compare_sets, ["a", "b"], self.tile, sets, load_expr
        )

    def with_loners_merged(self, members: DataFrame) -> DataFrame:
        """Assign one placeholder component to members that provably cannot match each other.

        Shingles unique to a member (``own``) add to a union but never to an intersection. A
        singleton, such as a templated page, has so many that it misses the threshold with any
        partner that has as many, so no two singletons need to be compared.
        """
        sets = _materialize(self.full_sets(members))
        by_shingle = sets.select("node", F.explode("set").alias("shingle")).groupBy(
            "shingle"
        )
        unique_shingles = by_shingle.agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        ).filter("n = 1")
        agg_exprs = "count(size) AS texts", "sum(size) AS size", "count(shingle) AS own"
        counts = (
            sets.unionByName(unique_shingles, True)
            .groupBy("node")
            .agg(*map(F.expr, agg_exprs))
        )
        below_threshold = (
            F.expr("(size - own) / (size + own)") < self.minhash.threshold - 1e-9
        )
        singletons = (
            counts.filter("texts = 1")
            .filter(below_threshold)
            .select("node", F.lit(_SINGLETON_GROUP))
        )
        joined = members.join(
            singletons.toDF("node", "merged").hint("merge"), "node", "left"
        )
        return joined.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )

    def bucket_members(self) -> DataFrame:
        """Return the members of multi-node buckets. ``reach`` is the total size of a node's buckets."""
        postings = self.nodes.select("node", F.explode("bands").alias("bucket"))
        partitioned = repartition_fixed(
            assign_slices(postings, "bucket", self.tile), "bucket", "slice"
        )
        size = F.count("*").over(Window.partitionBy("bucket", "slice")) * F.col(
            "slices"
        )
        collisions = partitioned.withColumn("size", size).filter("size > 1")
        reach = F.sum("size").over(Window.partitionBy("node")).alias("reach")
        return collisions.select(
            "bucket", "slice", "node", reach, F.col("node").alias("component")
        )

    def unsettled(self, members: DataFrame) -> DataFrame:
        """Keep buckets with multiple components, adding the highest-``reach`` member as ``pivot``."""
        members = _materialize(members)
        slices = members.groupBy("bucket", "slice").agg(
            F.max(F.struct("reach", "node", "component")).alias("best"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        bucket_window = Window.partitionBy("bucket")
        is_mixed = (
            F.min("low").over(bucket_window) < F.max("high").over(bucket_window)
        ).alias("mixed")
        slices = slices.select(
            "bucket",
            "slice",
            F.max("best").over(bucket_window).alias("pivot"),
            is_mixed,
        )
        unresolved_slices = slices.filter("mixed").drop("mixed").hint("merge")
        return _materialize(members.join(unresolved_slices, ["bucket", "slice"]))

    def links(self) -> DataFrame:
        """Return edges ``a``, ``b`` that connect all near-duplicate nodes."""
        members = self.unsettled(self.bucket_members())
        edges = None
        cost = math.inf
        differs_from_pivot = F.col("component") != F.col("pivot.component")
        while True:
            pivot_groups = members.filter(differs_from_pivot).selectExpr(
                "pivot.node AS group",
                "pivot.node AS key",
                "stack(2, pivot.node, pivot.component, true, node, component, false)"
                " AS (node, component, is_left)",
            )
            new_edges = self.confirm(self.screen(_materialize(pivot_groups.distinct())))
            components = connected_components(
                new_edges if edges is None else new_edges.union(edges)
            )
            edges = components.toDF("a", "b")
            remaining = members.filter("node != pivot.node").join(
                components, "node", "left"
            )
            remaining = remaining.withColumn(
                "component", F.coalesce("root", "node")
            ).drop("root", "pivot")
            if cost < math.inf:
                remaining = self.with_loners_merged(remaining)
            members = self.unsettled(remaining)
            prev_cost = cost
            counts = F.count("*").alias("n"), F.count_if(differs_from_pivot).alias(
                "outside"
            )
            buckets = members.groupBy("bucket").agg(*counts)
            num_members, cost = buckets.selectExpr(
                "sum(n)", "sum(1D * n * outside)"
            ).first()
            if not num_members:
                return edges
            # More pivot rounds only help while the remaining cost is high and falling quickly.
            if cost <= num_members * self.tile or cost > 0.75 * prev_cost:
                break
        groups = self.last_groups(
            members.withColumn("is_left", differs_from_pivot), num_members, cost
        )
        sides = F.explode(
            F.when(F.col("is_left"), F.lit([False, True])).otherwise(F.lit([False]))
        )
        return edges.union(
            self.confirm(self.screen(groups.withColumn("is_left", sides)))
        )

    def last_groups(
        self, members: DataFrame, num_members: int, bucket_cost: float
    ) -> DataFrame:
        """Group the remaining members by bucket, or by prefix filter if ``bucket_cost`` is high.

        A pair is compared once per bucket it shares. Partitioning by rare shingles instead costs
        one row per shingle, but never leaves more work than a single all-pairs comparison.
        """
        if bucket_cost > ROW_COST * num_members:
            nodes = members.select("node", "component").distinct().hint("merge")
            num_shingles = (
                self.nodes.join(nodes, "node").agg(F.sum("n_shingles")).first()[0]
            )
            if bucket_cost > ROW_COST * num_shingles:
                sets = self.full_sets(members).join(nodes, "node")
                groups, prefix_cost = build_prefix_groups(sets, self.minhash.threshold)
                if prefix_cost < bucket_cost:
                    return groups.withColumn("key", F.col("group"))
        # Buckets that share a pivot mostly overlap, so key by pivot to shuffle their sets only once.
        return members.selectExpr(
            "bucket group", "pivot.node key", "node", "component", "is_left"
        )


@storage.stored("duplicate-groups")
def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Texts that are null or contain no words are never linked. Rows with a null id are never
    linked and always kept. Rows that share an id are treated as one document with multiple texts.
    Texts are never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    sketches = _materialize(map_documents(docs, minhash.sketch, SKETCH_SCHEMA))
    valid = (
        sketches.withColumnRenamed("doc_id", "node").dropna().filter("n_shingles > 0")
    )
    content_groups = valid.groupBy("content").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    joined = lookup(valid, content_groups.filter("n > 1").drop("n"), "content")
    representatives = _materialize(joined.filter("node = first").distinct())
    nodes = joined.filter("first IS NULL").unionByName(representatives)
    near_edges = _DuplicateLinker(docs, nodes, minhash, tile).links()
    exact_edges = joined.filter("node != first").select("node", "first")
    components = connected_components(near_edges.union(exact_edges)).toDF(
        "doc_id", "root"
    )
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(root = doc_id, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all input columns, for each document that ``near_duplicates`` keeps.

    If an id is repeated, an arbitrary one of its rows is retained. Rows with a null id or no words
    are all retained.
    """
    doc_counts = near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    affected_ids = measured(
        doc_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    repeated_ids = affected_ids.filter("kept")
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id"]))
