"""Arrow UDF helpers for the few steps that run Python per file, passage or batch of lines."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 1 << 20
_TEXT_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def iter_row_chunks(columns: Sequence[pa.Array]) -> Iterator[Iterator[tuple]]:
    """Yield the rows of Arrow columns as Python values, in chunks of about 1 MB.

    A batch may contain thousands of whole files, which use many times more memory once parsed.
    """
    row_sizes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if column.type in _TEXT_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            row_sizes += column.nbytes // max(len(column), 1)
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES)) + 1
    ).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(row_sizes)]):
        yield zip(*(column[start:end].to_pylist() for column in columns))


def make_row_udf(function: Callable, result_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to Python values. Tuples become structs."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        result_chunks = (
            [function(*row) for row in rows] for rows in iter_row_chunks(columns)
        )
        return pa.concat_arrays(
            [pa.array(chunk, arrow_type) for chunk in result_chunks]
        )

    apply.__name__ = function.__name__
    # Mark as nondeterministic, or the optimizer re-evaluates the UDF for every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()
