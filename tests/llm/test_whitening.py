"""Test whitening against an in-memory singular value decomposition of the full matrix."""

import numpy as np
import pytest

from linemine.llm.whitening import Whitening, fit_whitening, solve_triangular
from tests.llm.support import with_conflicting_columns
from tests.support import make_df


def make_embeddings_df(spark, vectors):
    rows = enumerate(vector if vector is None else list(vector) for vector in vectors)
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.repartition(3))


def whitened(model, df, k=None) -> list:
    return [row.whitened for row in model.transform(df, k).orderBy("vec_id").collect()]


def make_vectors_with_stddevs(stddevs, n=600) -> np.ndarray:
    """Return zero-mean vectors with exactly the given standard deviations along random orthogonal axes."""
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(n, len(stddevs)))
    rotation = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2))[0]
    return np.linalg.qr(noise - noise.mean(axis=0))[0] * np.sqrt(n) * stddevs @ rotation


def test_substitution_solves_a_triangular_system():
    rng = np.random.default_rng(0)
    factor = np.triu(rng.normal(size=(7, 7))) + 3 * np.eye(7)
    rhs = rng.normal(size=(20, 7))
    assert np.allclose(solve_triangular(rhs, factor) @ factor, rhs)


def test_components_match_numpy_svd(spark):
    matrix = np.floor(make_vectors_with_stddevs(np.linspace(40, 3, 12))) + 10**12
    df = make_embeddings_df(spark, matrix)
    model = fit_whitening(df)
    centred = matrix - 10**12 - (matrix - 10**12).mean(axis=0)
    u, singular_values, vt = np.linalg.svd(centred, full_matrices=False)
    assert model.n == 600 and np.allclose(
        model.variances, singular_values**2 / 600, rtol=1e-12, atol=0
    )
    signs = np.sign((model.components * vt).sum(axis=1))
    assert np.allclose(
        whitened(model, df, 5), (u * signs)[:, :5] * 600**0.5, atol=1e-10
    )
    assert (
        model.explained.sum() == pytest.approx(1) and model.identity_error(df) < 1e-12
    )


def test_recovers_variances_below_covariance_matrix_precision(spark):
    stddevs = np.logspace(0, -11, 8)
    matrix = make_vectors_with_stddevs(stddevs)
    df = make_embeddings_df(spark, matrix)
    model = fit_whitening(df)
    assert np.allclose(model.variances, stddevs**2, rtol=1e-4, atol=0)
    assert model.identity_error(df) < 1e-4
    assert not np.allclose(
        np.linalg.eigvalsh(np.cov(matrix.T))[::-1], stddevs**2, 0.5, 0
    )


def test_constant_and_collinear_dimensions_add_no_components(spark):
    independent = np.floor(make_vectors_with_stddevs([50, 20, 5]))
    df = make_embeddings_df(
        spark,
        np.column_stack(
            (independent, independent[:, 0] - independent[:, 1], np.full(600, 0.1))
        ),
    )
    model = fit_whitening(df)
    assert model.components.shape == (3, 5) and model.identity_error(df) < 1e-10


def test_skips_invalid_vectors_and_counts_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [1.0] * 5000,
    ]
    df = make_embeddings_df(spark, [[0.0, 7.0]] * 3 + [[4.0, 7.0], *invalid_vectors])
    model = fit_whitening(df)
    assert model.n == 4 and np.allclose(model.variances, [3])
    actual = whitened(model, df, 16)
    assert np.allclose(actual[:4], np.array([[-1], [-1], [-1], [3]]) / 3**0.5)
    assert actual[4:] == [None] * len(invalid_vectors)
    assert model.transform(df).columns == [*df.columns, "whitened"]


def test_whitens_data_with_equal_variances(spark):
    df = make_embeddings_df(spark, np.vstack((np.eye(3), -np.eye(3))))
    model = fit_whitening(df)
    assert np.allclose(model.explained, 1 / 3) and model.identity_error(df) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None] * 2), ([[0.1, 0.7]] * 7, [[]] * 7)],
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert whitened(model, df) == expected and model.identity_error(df) == 0


@pytest.mark.parametrize(
    "vectors", [make_vectors_with_stddevs([9, 2, 1e-5]) + 10**6, [[0.1, 0.7, 2.0]], []]
)
def test_save_load_round_trip_gives_identical_output_on_new_vectors(
    spark, remote, vectors
):
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, f"{remote}/model.json")
    model = fit_whitening(make_embeddings_df(spark, vectors))
    model.save(spark, f"{remote}/model.json")
    loaded = Whitening.load(spark, f"{remote}/model.json")
    new_df = make_embeddings_df(spark, [[1e6, 1e6 + 1, 1e6 - 3], None, [1.0]])
    assert loaded.n == len(vectors) and whitened(loaded, new_df) == whitened(
        model, new_df
    )
