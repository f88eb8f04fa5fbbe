"""Array files that one task writes to shared storage and any task can memory-map.

Workers on the same machine share the mapped pages, and the OS evicts pages that are not in use.
"""

import os
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import SparkFiles

from linemine.storage import task_filesystem

_ALIGNMENT = 64


def write_arrays(uri: str, arrays: Iterable[np.ndarray]) -> None:
    """Write arrays to a temporary file and rename it, so retried or speculative tasks are safe."""
    fs, path = task_filesystem(uri)
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp_path) as stream:
        for array in arrays:
            pa.ipc.write_tensor(
                pa.Tensor.from_numpy(np.ascontiguousarray(array)), stream
            )
            stream.write(bytes(-stream.tell() % _ALIGNMENT))
    fs.move(tmp_path, path)


def _mmap_local_file(path: str) -> list[np.ndarray]:
    arrays = []
    with pa.memory_map(path) as stream:
        while stream.tell() < stream.size():
            arrays.append(pa.ipc.read_tensor(stream).to_numpy())
            stream.seek(-stream.tell() % _ALIGNMENT, os.SEEK_CUR)
    return arrays


def mmap_arrays(uri: str, keep: bool = True) -> list[np.ndarray]:
    """Memory-map the arrays in a file, downloading it to the executor's disk first if it is remote.

    If ``keep`` is true, the local copy is cached for later calls. Otherwise it lasts only as long
    as the returned arrays.
    """
    fs, path = task_filesystem(uri)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return _mmap_local_file(path)
    cache_path = os.path.join(
        SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, uri).hex
    )
    if os.path.exists(cache_path):
        return _mmap_local_file(cache_path)
    tmp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
    arrow_fs.copy_files(path, tmp_path, source_filesystem=fs)
    arrays = _mmap_local_file(tmp_path)
    if keep:
        os.replace(tmp_path, cache_path)
    else:
        os.remove(tmp_path)
    return arrays
