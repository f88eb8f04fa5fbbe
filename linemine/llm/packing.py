"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram tracks the number of open windows (bins) at each fill level. Each document is assigned
to the level, or new window, that minimizes the sum of squared counts (Csirik et al. 2006). This
keeps a wide range of gap sizes available, so most documents find a gap they fill. The algorithm is
online, so each input partition is tokenized and packed as one stream, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemine.llm import arrays
from linemine.llm.texts import select_id_and_text, iter_text_slices
from linemine.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder

_SEQUENCE_SCHEMA = """ids binary, n_tokens int, moved_tokens int, pieces array<struct<
    doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_SLICE_BYTES = 3 << 20
_BATCH_TOKENS = 1 << 20
_MAX_OPEN_WINDOWS = 4096


class Piece(NamedTuple):
    """A span of token ``ids`` beginning at ``start`` in a document of ``doc_tokens`` tokens.

    ``moved`` is true if draining moved the piece out of its assigned window to fill another.
    """

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    moved: bool = False

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), tail


class SequencePacker:
    """Online bin packer for one stream. A window with at most ``slack`` free slots counts as full."""

    def __init__(self, length: int, slack: int, open_windows: int = _MAX_OPEN_WINDOWS):
        self.length = length
        self.full = length - slack
        self.open_windows = open_windows
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.counts = np.zeros(self.length + 1, np.int32)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(self.full)]
        self.open = 0

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or 0 for a new window. Ties go to the highest."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.length - size + 1])[::-1], 0
        )
        cost_added = np.where(
            levels + size < self.full, 2 * self.counts[levels + size] + 1, 0
        )
        cost_removed = np.where(levels > 0, 2 * self.counts[levels] - 1, 0)
        return int(levels[np.argmin(cost_added - cost_removed)])

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of at most ``length`` tokens to a window, and yield the window if it is full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        level += len(piece.ids)
        if level >= self.full:
            yield window
        else:
            self.windows[level].append(window)
            self.counts[level] += 1
            self.open += 1

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all open windows, filling the fullest with pieces split from the emptiest."""
        pending = [window for level in reversed(self.windows) for window in level]
        self._start_afresh()
        for index, window in enumerate(pending):
            gap = self.length - sum(len(piece.ids) for piece in window)
            while gap > self.length - self.full and index < len(pending) - 1:
                head, tail = pending[-1].pop().cut(gap)
                window.append(head._replace(moved=True))
                gap -= len(head.ids)
                if len(tail.ids):
                    pending[-1].append(tail)
                elif not pending[-1]:
                    pending.pop()
            yield window

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield packed windows, draining whenever too many are open to bound memory use."""
        for piece in documents:
            while len(piece.ids) > self.length:
                head, piece = piece.cut(self.length)
                yield [head]
            yield from self.place(piece._replace(ids=piece.ids.copy()))
            if self.open > self.open_windows:
                yield from self.drain()
        yield from self.drain()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    slack: int = 8,
    open_windows: int = _MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Return one row per packed sequence, with ``sequence_id``, ``ids``, ``n_tokens`` and ``pieces``.

    ``ids`` holds ``length`` little-endian uint32 token ids, padded after the first ``n_tokens``.
    Each piece records that ``length`` tokens of ``doc_id``, beginning at ``start``, are stored at
    ``offset``. Every document ends with ``end_id``, and each token belongs to exactly one piece.

    A document is split only if it is longer than a sequence or is used to fill an open window
    during a drain. A stream is drained at its end and whenever more than ``open_windows`` windows
    are open, which bounds task memory. Every sequence except a stream's last has at most ``slack``
    padding tokens. A null or empty text is encoded as just ``end_id``; duplicate rows and null ids
    are packed like any other row. Sequence ids are unique but not consecutive. To mix sources,
    repartition ``docs`` first. Other columns are ignored regardless of name, and empty input
    returns no rows.

    ``moved_tokens`` counts the tokens moved into a sequence during a drain. If they are a large
    share of ``n_tokens``, use more documents per partition or increase ``open_windows``.
    """
    if not 0 <= slack < length:
        raise ValueError("slack must be at least 0 and less than length")
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for other_cols, texts in iter_text_slices(batches, _SLICE_BYTES):
            ids, offsets = arrays.flatten_list_array(encode(texts))
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, token_ids in zip(
                other_cols["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, 0, len(token_ids), token_ids)

    def to_row(window: list[Piece]) -> dict:
        ids = np.full(length, pad_id, TOKEN_ID_DTYPE)
        pieces = []
        offset = 0
        for doc_id, start, doc_tokens, token_ids, _ in window:
            ids[offset : offset + len(token_ids)] = token_ids
            pieces.append((doc_id, start, len(token_ids), doc_tokens, offset))
            offset += len(token_ids)
        num_moved = sum(len(piece.ids) for piece in window if piece.moved)
        return {
            "ids": ids.tobytes(),
            "n_tokens": offset,
            "moved_tokens": num_moved,
            "pieces": pieces,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(
            to_row, SequencePacker(length, slack, open_windows).pack(tokenize(batches))
        )
        for row_batch in batched(rows, 1 + _BATCH_TOKENS // length):
            yield pa.RecordBatch.from_pylist(list(row_batch), arrow_schema)

    sequences = select_id_and_text(docs).mapInArrow(pack_partition, schema)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``ids`` sliced to that piece."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    itemsize = TOKEN_ID_DTYPE.itemsize
    piece_ids = F.expr(
        f"substring(ids, int(offset * {itemsize} + 1), int(length * {itemsize}))"
    )
    return pieces.withColumn("ids", piece_ids)
