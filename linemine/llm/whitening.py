"""Whiten embeddings using shifted CholeskyQR (Fukaya et al. 2020).

The eigenvalues of a covariance matrix lose twice as many digits of precision as the singular values
of the data, so the centred rows ``A`` are factored as ``QR`` instead. Each pass sums the Gram matrix
of the current ``Q`` across all tasks, and its Cholesky factor brings the next ``Q`` closer to
orthogonal. A small diagonal shift prevents the factorization from breaking down while ``Q`` is
ill-conditioned. The product ``R`` of all factors has the same singular values and right singular
vectors as ``A``.

``Q`` is never materialized: tasks recompute it from their rows with one triangular solve per factor.
Only square matrices of the embedding dimension are shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm import arrays
from linemine.llm.sums import sum_in_tasks

_EPSILON = np.finfo(float).eps
# Each shifted pass reduces the condition number by about five digits, and a double has sixteen.
_MAX_PASSES = 6
# Within this distance of the identity, one unshifted pass makes Q orthogonal to working precision.
_ORTHOGONALITY_TOLERANCE = 0.5


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``dim`` finite entries, and those vectors as a matrix."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dim
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    rows = entries.reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(rows).all(axis=1) & (dim > 0)
    is_valid[is_valid] = is_finite
    return is_valid, rows[is_finite]


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``Q @ factor = rows`` for ``Q`` by substitution, given an upper triangular factor."""
    if len(factor) == 1:
        return rows / factor[0, 0]
    half = len(factor) // 2
    left = solve_triangular(rows[:, :half], factor[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
    )
    return np.hstack((left, right))


def _compute_moments(
    vectors: DataFrame, centre: np.ndarray, factors: Sequence[np.ndarray] = ()
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, sum and Gram matrix of the centred rows, solved against ``factors``."""
    dim = centre.shape[1]

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        centred = _filter_valid_vectors(batch["vector"], dim)[1] - centre[0] - centre[1]
        rows = np.column_stack(
            (np.ones(len(centred)), reduce(solve_triangular, factors, centred))
        )
        return rows.T @ rows

    sums = sum_in_tasks(vectors, compute_batch_moments, (dim + 1, dim + 1))
    if not np.isfinite(sums).all():
        raise ValueError("the vectors are too large for their squares to be summed")
    return int(sums[0, 0]), sums[0, 1:], sums[1:, 1:]


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor with the smallest diagonal shift that covers rounding error."""
    shift = 11 * (len(gram) + 1) * _EPSILON * np.trace(gram)
    shift -= 2 * min(np.linalg.eigvalsh(gram)[0], 0)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)


def _rank_deficient_factor(gram: np.ndarray) -> np.ndarray:
    """Return an unshifted triangular factor of a rank-deficient Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.linalg.qr(np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T, "r")


@dataclass(frozen=True)
class Whitening:
    """The principal components of ``n`` vectors, in descending order of population variance.

    ``components`` are unit rows whose largest entry is positive; the basis is arbitrary for equal
    variances. ``centre`` stores the mean as the sum of two rows, so that a large offset causes no
    loss of precision.
    """

    n: int
    centre: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as JSON, so later vectors are projected into the same space.

        Any existing data at the path is moved to a backup.
        """
        storage.move_to_backup(spark, path)
        storage.write_text_file(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        if (model_json := storage.read_text_file(spark, path)) is None:
            raise FileNotFoundError(f"{path} holds no whitening model")
        saved = json.loads(model_json)
        centre = np.array(saved["centre"])
        variances = np.array(saved["variances"])
        components = np.reshape(saved["components"], (len(variances), centre.shape[1]))
        return cls(saved["n"], centre, components, variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def transform(
        self,
        rows: DataFrame,
        k: int | None = None,
        input_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Add ``output_col`` with the first ``k`` whitened coordinates of each vector.

        An existing column of that name is replaced. The value is null for vectors that fitting
        would exclude, and shorter than ``k`` if there are fewer components. Empty input returns no
        rows.
        """
        centre = self.centre
        projection = self.components[:k].T / np.sqrt(self.variances[:k])

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _filter_valid_vectors(vectors, centre.shape[1])
            projected = arrays.matrix_to_list_array(
                (matrix - centre[0] - centre[1]) @ projection
            )
            return projected.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter.
        whiten_udf = whitened.asNondeterministic()
        return rows.withColumn(
            output_col, whiten_udf(rows[input_col].cast("array<double>"))
        )

    def identity_error(
        self, rows: DataFrame, k: int | None = None, input_col: str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        dim = len(self.variances[:k])
        if not dim:
            return 0.0
        whitened = self.transform(
            rows.select(input_col), k, input_col, "vector"
        ).select("vector")
        n, sums, gram = _compute_moments(whitened, np.zeros((2, dim)))
        mean = sums / max(n, 1)
        return float(
            np.abs(gram / max(n, 1) - np.outer(mean, mean) - np.eye(dim)).max()
        )


def fit_whitening(rows: DataFrame, input_col: str = "embedding") -> Whitening:
    """Compute the principal components of all vectors, in four to eight passes over the data.

    Vectors are excluded if they are null or empty, contain a null or non-finite entry, or differ
    from the most common length (ties go to the shorter). Duplicate vectors count each time.
    Directions whose variance is within rounding error yield no component, so empty input or a
    single vector yields none. Other columns are ignored regardless of their names.
    """
    vectors = rows.select(rows[input_col].cast("array<double>").alias("vector"))
    valid_vectors = vectors.filter(
        "size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("width")).count()
    dim, n = dim_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
    centre, factors = np.zeros((2, dim)), []
    if n:
        sums = sum_in_tasks(
            vectors,
            lambda batch: _filter_valid_vectors(batch["vector"], dim)[1].sum(0),
            dim,
        )
        centre[0] = sums / n
        _, sums, gram = _compute_moments(vectors, centre)
        centre[1] = sums / n
        gram, uncentred_trace = gram - n * np.outer(centre[1], centre[1]), np.trace(
            gram
        )
    if not n or np.trace(gram) <= dim * _EPSILON * uncentred_trace:
        return Whitening(n, centre, np.empty((0, dim)), np.empty(0))

    for _ in range(_MAX_PASSES - 1):
        factors.append(_shifted_cholesky(gram))
        gram = _compute_moments(vectors, centre, factors)[2]
        if np.linalg.norm(gram - np.eye(dim), 2) <= _ORTHOGONALITY_TOLERANCE:
            factors.append(np.linalg.cholesky(gram, upper=True))
            break
    else:
        factors.append(_rank_deficient_factor(gram))
    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    is_nonzero = singular_values > singular_values[0] * 8 * dim * _EPSILON
    signs = np.sign(components[np.arange(dim), np.abs(components).argmax(axis=1)])
    return Whitening(
        n,
        centre,
        (components * signs[:, None])[is_nonzero],
        singular_values[is_nonzero] ** 2 / n,
    )
