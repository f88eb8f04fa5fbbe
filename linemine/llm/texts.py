"""Vectorized text processing on flat arrays of characters, word hashes and shingle hashes."""

import codecs
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemine.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    value_counts_by_run,
    run_offsets,
    mix64,
)
from linemine.session import repartition_if_small

WINDOW_BYTES = 1 << 20

_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_WHITESPACE = b"\t\n\v\f\r "
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

TextTransform = Callable[[pa.Array], Sequence]


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the corpus columns: ``doc_id`` as a long and ``text`` as valid UTF-8."""
    return docs.select(F.col("doc_id").cast("long"), valid_utf8_text())


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches at row boundaries about every ``slice_bytes`` of text to bound memory use.

    Yields the non-text columns and the ``text`` column, with nulls replaced by empty strings.
    """
    for batch in batches:
        texts = batch["text"]
        other_cols = batch.drop_columns(["text"])
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
        bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield other_cols[start:end], texts[start:end].fill_null("")


def map_texts(
    df: DataFrame,
    transform: TextTransform,
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns, computed per slice by ``transform``."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_types = to_arrow_schema(StructType.fromDDL(output_ddl)).types
    names = schema.names

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for other_cols, texts in iter_text_slices(batches, slice_bytes):
            output_cols = [
                pa.array(values, dtype)
                for values, dtype in zip(transform(texts), arrow_types)
            ]
            yield pa.record_batch(other_cols.columns + output_cols, names)

    return df.mapInArrow(transform_partition, schema)


def map_documents(
    docs: DataFrame,
    transform: TextTransform,
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and the columns ``transform`` computes from its text."""
    return map_texts(
        repartition_if_small(select_id_and_text(docs)),
        transform,
        output_ddl,
        slice_bytes,
    )


def filter_documents(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the documents whose text satisfies ``predicate``, preserving all columns."""

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([predicate(text_slice) for _, text_slice in slices])
        )

    return docs.where(matches_predicate(valid_utf8_text()))


def iter_character_windows(
    texts: pa.Array, encode_char: Callable[[str], int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all characters mapped through ``encode_char``, in windows of ``WINDOW_BYTES``.

    Each window is paired with the text offsets relative to its start, which may fall outside it.
    Processing takes tens of bytes per character, so a long text must not be expanded all at once.
    """
    data = _concat_utf8_bytes(texts)
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    chunks = (
        data[start : start + WINDOW_BYTES]
        for start in range(0, len(data), WINDOW_BYTES)
    )
    for window in codecs.iterdecode(chunks, "utf-8"):
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        lookup_table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint32)
        alphabet = np.concatenate(
            (np.arange(128), np.unique(code_points[code_points > 127]))
        )
        lookup_table[alphabet] = [
            encode_char(chr(code_point)) for code_point in alphabet
        ]
        yield lookup_table.take(code_points), offsets
        offsets = offsets - len(code_points)


def _concat_utf8_bytes(texts: pa.Array) -> bytes:
    """Return the concatenated UTF-8 bytes of all texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return data[start:end].to_pybytes() if data else b""


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in the first block."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    tail_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) * 8
    tail_blocks = blocks[np.repeat(starts[long_idx], tail_counts) + tail_offsets]
    tail_blocks &= _LOW_BYTE_MASKS.take(
        np.repeat(sizes[long_idx], tail_counts) - tail_offsets, mode="clip"
    )
    tail_blocks = mix64(
        mix64(tail_blocks) + tail_offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_idx] += np.add.reduceat(tail_blocks, sizes_to_offsets(tail_counts)[:-1])
    return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64


@dataclass(frozen=True)
class Terms:
    """Flat array of 64-bit word or shingle hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def shingles(self, width: int, *, keep_short: bool = False) -> "Terms":
        """Hash all ``width``-grams. With ``keep_short``, a shorter non-empty text is one shingle."""
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], width - 1), 0)
        n_windows = len(padded) - width + 1
        hashes = hash_columns(
            padded[shift : shift + n_windows] for shift in range(width)
        )
        sizes = np.maximum(self.sizes - width + 1, (self.sizes > 0) & keep_short)
        starts = self.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
        return Terms(hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def as_sets(self) -> "Terms":
        """Return each text's distinct terms in ascending order."""
        hashes, _, offsets = value_counts_by_run(self.hashes, self.offsets)
        return Terms(hashes, offsets)


def _split_and_hash(texts: pa.Array, separators: bytes) -> Terms:
    data = (
        _concat_utf8_bytes(texts)
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Terms(_hash_spans(data, starts, sizes), np.searchsorted(starts, offsets))


def words(texts: pa.Array) -> Terms:
    """Split on ASCII whitespace and hash each word, lowercasing only A-Z."""
    return _split_and_hash(texts, _ASCII_WHITESPACE)


def tokenize_words(texts: pa.Array) -> Terms:
    """Hash lowercased runs of letters, marks and digits. Each Han or kana character is a word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    return _split_and_hash(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 "), _ASCII_SEPARATORS
    )
