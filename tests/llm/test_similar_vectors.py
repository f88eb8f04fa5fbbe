"""Test embedding grouping against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from linemine.llm.multi_index import MultiIndex
from linemine.llm.similar_vectors import similar_vectors
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def make_embeddings_df(spark, rows, element_type: str = "double"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return with_conflicting_columns(make_df(spark, rows, schema))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_traversal_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebook_a, codebook_b, vectors = (
        rng.normal(size=shape) for shape in [(5, 3), (5, 2), (20, 5)]
    )
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    expected = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2))
    assert np.array_equal(
        np.column_stack([*MultiIndex(codebook_a, codebook_b).traverse(vectors)]),
        expected,
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        (anchors, 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal))
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, v, 1) for n, v in enumerate(vectors.tolist())], "float"
    )
    actual = collect_by_id(similar_vectors(embeddings_df, 0.93, tile=32), "vec_id")
    matched_ids = [n for n in range(1500) if actual[n].n_links]
    assert len(matched_ids) >= 950 and max(matched_ids) < 1000
    assert all(actual[1500 + n][1:] == (1, n, False) for n in matched_ids)


def test_recall_for_longer_vectors_with_uninformative_leading_dimensions(spark):
    rng = np.random.default_rng(3)
    anchors = l2_normalize(rng.normal(size=(300, 100)))
    noise = rng.normal(size=(300, 100))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    pairs = np.vstack((anchors, 0.9301 * anchors + np.sqrt(1 - 0.9301**2) * orthogonal))
    padded = np.hstack((rng.normal(size=(600, 32)) * 1e-6, pairs))
    vectors = padded.tolist() + rng.normal(size=(2000, 32)).tolist()
    result_df = similar_vectors(
        make_embeddings_df(spark, [(n, v, 1) for n, v in enumerate(vectors)]), 0.93
    )
    assert result_df.filter("n_links = 1").count() >= 0.9 * 600


@pytest.mark.parametrize("tile", [8, 512])
def test_link_counts_are_exact_in_dense_clusters(spark, tile):
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.normal(size=(1, 6)))
    cluster = centre + rng.normal(size=(300, 6)) * rng.choice(
        [0.01, 0.1, 0.3], (300, 1)
    )
    vectors = np.vstack(
        (cluster, cluster[:1].repeat(40, axis=0), rng.normal(size=(160, 6)))
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    embeddings_df = make_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    # An unreachable recall target forces every vector to probe every cell.
    result_df = similar_vectors(
        embeddings_df, 0.93, within="label", recall=2, tile=tile
    )
    assert_rows_equal(
        result_df, [(n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in roots]
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    similar_rows = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    result_df = similar_vectors(
        make_embeddings_df(spark, rows + similar_rows), 0.93, within="label", tile=2
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 2, 30, n == 30) for n, _, _ in similar_rows
    ]
    assert_rows_equal(result_df, expected)


def test_empty_table(spark):
    assert similar_vectors(make_embeddings_df(spark, []), 0.93).isEmpty()
