"""Test that Arrow batches of file contents are converted to Python objects incrementally."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa

from linemine.functions.rowwise import make_row_udf
from linemine.sinks.files import _iter_rows


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_row_udf_does_not_buffer_full_input_or_output_batch(spark):
    def split_words(text: str | None) -> list[str] | None:
        return text and text.split()

    texts = [None, *(f"word{n} " * 2000 for n in range(1000))]
    udf_func = make_row_udf(split_words, "array<string>").func
    column = pa.array(texts)
    results, peak_bytes = measure_peak_memory(lambda: udf_func(column))
    assert all(
        result.as_py() == split_words(text)
        for result, text in zip(results, texts, strict=True)
    )
    assert peak_bytes < 30 << 20 and len(udf_func(column[:0])) == 0


def test_file_sink_does_not_buffer_full_batch():
    paths = list(map(str, range(2000)))
    batch = pa.record_batch({"path": paths, "content": [bytes(20_000)] * len(paths)})
    sizes, peak_bytes = measure_peak_memory(
        lambda: [(path, len(content)) for path, content in _iter_rows([batch])]
    )
    assert sizes == [(str(n), 20_000) for n in range(2000)] and peak_bytes < 5 << 20
