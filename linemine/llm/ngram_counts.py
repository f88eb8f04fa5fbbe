"""Count a corpus's words and n-grams into sharded hash tables, with one shuffle per order.

Counts are pre-aggregated within each task, and n-grams are sharded by a hash of all their words, so
neither frequent words nor heavily duplicated texts cause skew. Counts are shuffled as one
compressed packet per task and shard, a tenth of the size of one row per n-gram. With many shards
these packets would be tiny, so they are instead addressed to a range of shards and split at
intermediate hops.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linemine.llm import arrays
from linemine.llm.arrays import narrowed
from linemine.llm.hash_arrays import ShardedHashTable
from linemine.llm.texts import Terms, iter_text_slices, words

START, UNKNOWN, _FIRST_WORD = range(3)
# Totals per order: the number of n-grams with count 1, 2, 3, 4 and 5+, then the sum of all counts.
NUM_TOTALS = 6

_EOS_HASH = 0
_SLICE_BYTES = 8 << 20
_WORDS_PER_BATCH = 1 << 20
_GRAMS_AT_ONCE = 1 << 21
_MOST_ADDRESSES = 128
_PACKET_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int64(),
        "columns": pa.list_(pa.list_(pa.binary())),
        "totals": pa.list_(pa.int64()),
    }
)

Columns = Sequence[np.ndarray]


def _tokenize_with_eos(texts: pa.Array) -> Terms:
    """Split each text into word hashes and append an end-of-sequence token."""
    tokens = words(texts)
    offsets = tokens.offsets + np.arange(len(tokens.offsets))
    return Terms(np.insert(tokens.hashes, tokens.offsets[1:], _EOS_HASH), offsets)


@dataclass(frozen=True)
class Stream:
    """Dictionary-encoded tokens, with each text left-padded with start symbols.

    ``codes`` indexes into ``ids`` and ``counts``.
    """

    codes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Callable, order: int) -> "Stream":
        tokens = _tokenize_with_eos(texts)
        encoded = pa.array(tokens.hashes).dictionary_encode()
        counts, ids = vocabulary(encoded.dictionary.to_numpy()).T
        ids = np.append(np.uint64(START), np.maximum(ids, UNKNOWN))
        codes = np.insert(
            encoded.indices.to_numpy() + 1, tokens.offsets[:-1].repeat(order - 1), 0
        )
        offsets = tokens.offsets + np.arange(len(tokens.offsets)) * (order - 1)
        return cls(codes, narrowed(ids), np.append(0, counts), offsets)


def _sum_by_hash(
    hashes: np.ndarray, order: np.ndarray, keys: Columns, values: Columns
) -> tuple:
    """Reorder rows by the indices in ``order`` and sum the values over each run of equal hashes."""
    starts = arrays.run_offsets(hashes[order])[:-1]
    first_rows = order[starts]
    sums = [
        narrowed(np.add.reduceat(value[order], starts, dtype=np.uint64))
        for value in values
    ]
    return hashes[first_rows], [key[first_rows] for key in keys], sums


def _shard_spans_per_hop(num_shards: int) -> list[int]:
    """Return the number of shards a packet address covers at each routing hop, ending with 1."""
    num_hops = max(math.ceil(math.log(num_shards, _MOST_ADDRESSES)), 1)
    return [
        math.ceil(num_shards ** (1 / num_hops)) ** hop
        for hop in reversed(range(num_hops))
    ]


def _encode_packets(
    target: ShardedHashTable, keys: Columns, values: Columns, hashes=None, stop: int = 0
) -> list[dict]:
    """Encode rows as packets addressed to the shards of ``target``, for routing hop ``stop``.

    Each byte plane of a column is compressed separately.
    """
    hashes = arrays.hash_columns(keys) if hashes is None else hashes
    span = np.uint64(_shard_spans_per_hop(target.shards)[stop])
    # Sorting a packet by its first two columns makes them compress much better.
    sort_key = target.shard_of(hashes) // span
    for column, bits in ((keys[0], 20), (keys[1 % len(keys)] >> 8, 12), (hashes, 10)):
        sort_key = sort_key << bits | column.astype(np.uint64) & (1 << bits) - 1
    hashes, keys, values = _sum_by_hash(hashes, np.argsort(sort_key), keys, values)
    shards = target.shard_of(hashes) // span * span
    codec = pa.Codec("zstd", 1)

    def compress_planes(column: np.ndarray) -> list[bytes]:
        shifts = range(0, int(column.max()).bit_length(), 8)
        return [
            codec.compress((column >> shift).astype(np.uint8), asbytes=True)
            for shift in shifts
        ]

    bounds = arrays.run_offsets(shards).tolist()
    return [
        {
            "shard": int(shards[lo]),
            "size": hi - lo,
            "columns": [compress_planes(c[lo:hi]) for c in keys + values],
        }
        for lo, hi in zip(bounds, bounds[1:])
    ]


def _decode_packets(packets: pa.Table, width: int) -> list[np.ndarray]:
    """Decode a shard's packets into ``width`` columns, zero-filling any that a packet omits."""
    codec = pa.Codec("zstd")
    column_chunks = [[np.empty(0, np.uint8)] for _ in range(width)]
    for packet in packets.select(["size", "columns"]).drop_null().to_pylist():
        for chunks, planes in zip(column_chunks, packet["columns"] + [[]] * width):
            column = np.zeros(
                packet["size"], np.min_scalar_type(256 ** len(planes) - 1)
            )
            for byte_index, plane in enumerate(planes):
                decompressed = np.frombuffer(
                    codec.decompress(plane, len(column)), np.uint8
                )
                column |= decompressed.astype(column.dtype) << 8 * byte_index
            chunks.append(column)
    return [np.concatenate(chunks) for chunks in column_chunks]


def _map_to_packets(
    texts: DataFrame, build_packets: Callable[[Iterator[pa.Array]], Iterator[list]]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in build_packets(
            text_slice for _, text_slice in iter_text_slices(batches, _SLICE_BYTES)
        ):
            yield pa.RecordBatch.from_pylist(packets, _PACKET_SCHEMA)

    return texts.mapInArrow(map_partition, from_arrow_schema(_PACKET_SCHEMA))


def _route_packets(
    packets: DataFrame, num_shards: int, reencode: Callable[[pa.Table, int], list]
) -> DataFrame:
    """Merge and ``reencode`` the packets of each shard range until every packet targets one shard.

    A range is spread over as many tasks as it has shards, so each task handles about one shard's
    worth of data.
    """
    for hop, span in enumerate(_shard_spans_per_hop(num_shards)[:-1], 1):
        partition_id = F.expr(f"shard - shard % {span} + spark_partition_id() % {span}")
        grouped = (
            packets.withColumn("way", partition_id)
            .repartitionById(num_shards, "way")
            .groupBy("way")
        )
        packets = grouped.applyInArrow(
            _make_relay_fn(reencode, hop), from_arrow_schema(_PACKET_SCHEMA)
        )
    return packets


def _make_relay_fn(
    reencode: Callable[[pa.Table, int], list], stop: int
) -> Callable[[pa.Table], pa.Table]:
    def relay(packets: pa.Table) -> pa.Table:
        totals = packets.select(["shard", "totals"]).drop_null().to_pylist()
        return pa.Table.from_pylist(reencode(packets, stop) + totals, _PACKET_SCHEMA)

    return relay


def _reduce_by_shard(
    packets: DataFrame, num_shards: int, merge: Callable[[int, pa.Table], list]
) -> DataFrame:
    """Call ``merge`` for every shard, including shards that received no packets."""

    def reduce_shard(shard_packets: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            merge(shard_packets["shard"][0].as_py(), shard_packets), _PACKET_SCHEMA
        )

    all_shards = packets.sparkSession.range(0, num_shards, 1, 1).selectExpr(
        "int(id) AS shard"
    )
    partitioned = packets.unionByName(all_shards, True).repartitionById(
        num_shards, "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(
        reduce_shard, from_arrow_schema(_PACKET_SCHEMA)
    )


def _sum_totals(packets: DataFrame, width: int) -> list[int]:
    return list(
        packets.agg(*(F.sum(F.get("totals", index)) for index in range(width))).first()
    )


def count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> tuple[int, int]:
    """Write each token's count and id to ``vocabulary``; return the total and distinct token counts.

    Frequent tokens get small ids, which compress well.
    """

    def build_packets(slices: Iterator[pa.Array]) -> Iterator[list[dict]]:
        hashes = counts = np.empty(0, np.uint64)
        for text_slice in slices:
            if len(hashes) > _WORDS_PER_BATCH:
                yield _encode_packets(vocabulary, [hashes], [counts], hashes)
                hashes = counts = np.empty(0, np.uint64)
            new_hashes, new_counts = np.unique(
                _tokenize_with_eos(text_slice).hashes, return_counts=True
            )
            hashes = np.append(hashes, new_hashes)
            counts = np.append(counts, new_counts.view(np.uint64))
            hashes, _, (counts,) = _sum_by_hash(
                hashes, np.argsort(hashes, kind="stable"), [], [counts]
            )
        yield _encode_packets(vocabulary, [hashes], [counts], hashes)

    def merge(shard: int, packets: pa.Table) -> list[dict]:
        hashes, counts = _decode_packets(packets, 2)
        hashes, _, (counts,) = _sum_by_hash(hashes, np.argsort(hashes), [], [counts])
        ranking = np.argsort(counts, kind="stable")[::-1]
        ids = (
            np.arange(len(hashes), dtype=np.uint64) * vocabulary.shards
            + shard
            + _FIRST_WORD
        )
        vocabulary.write(shard, hashes[ranking], [counts[ranking], ids])
        return [{"totals": [int(counts.sum()), len(counts)]}]

    def reencode(packets: pa.Table, stop: int) -> list[dict]:
        hashes, counts = _decode_packets(packets, 2)
        return _encode_packets(
            vocabulary, [hashes], [counts], hashes.astype(np.uint64), stop
        )

    packets = _route_packets(
        _map_to_packets(texts, build_packets), vocabulary.shards, reencode
    )
    return tuple(_sum_totals(_reduce_by_shard(packets, vocabulary.shards, merge), 2))


def row_width(n: int, order: int) -> int:
    """Return the number of values stored per n-gram in a model of the given order."""
    return 1 if n == order else 5


def _make_shard_merger(
    levels: Sequence[ShardedHashTable], n: int
) -> Callable[[int, pa.Table], list[dict]]:
    """Return a function that writes a shard of n-grams and emits their prefix and suffix counts."""

    def merge(shard: int, packets: pa.Table) -> list[dict]:
        columns = _decode_packets(packets, n + row_width(n, len(levels)))
        hashes = arrays.hash_columns(columns[:n])
        hashes, ids, values = _sum_by_hash(
            hashes, np.argsort(hashes), columns[:n], columns[n:]
        )
        # An n-gram with two start symbols is only padding and passes its raw count to its suffix.
        non_padding = ids[1] != START if n > 1 else np.ones(len(hashes), bool)
        levels[n - 1].write(
            shard, hashes[non_padding], [value[non_padding] for value in values]
        )
        counts = values[0][non_padding]
        totals = [
            *np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:],
            counts.sum(),
        ]
        higher_order_totals = sum(packets["totals"].drop_null().to_pylist(), [])
        outgoing = [
            {"shard": shard, "totals": [*map(int, totals), *higher_order_totals]}
        ]
        if n > 1:
            outgoing += _encode_packets(
                levels[n - 2], ids[1:], [np.where(non_padding, 1, values[0])]
            )
            context_stats = [counts * 0, counts, counts == 1, counts == 2, counts > 2]
            outgoing += _encode_packets(
                levels[n - 2],
                [column[non_padding] for column in ids[:-1]],
                context_stats,
            )
        return outgoing

    return merge


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, levels: Sequence[ShardedHashTable]
) -> list[list[int]]:
    """Populate ``levels`` (unigrams first) and return the ``NUM_TOTALS`` totals for each level.

    An n-gram's first value is its raw count if it is of the highest order or begins with the start
    symbol, and otherwise its continuation count (the number of distinct preceding words). Below the
    highest order, four context statistics follow: the sum of its extensions' counts, and the number
    of extensions with count 1, 2 and 3+.
    """

    def build_packets(slices: Iterator[pa.Array]) -> Iterator[list[dict]]:
        lookup_words = vocabulary.reader()
        for text_slice in slices:
            stream = Stream.of(text_slice, lookup_words, len(levels))
            ids, positions = stream.ids[stream.codes], np.flatnonzero(stream.codes)
            for start in range(0, len(positions), _GRAMS_AT_ONCE):
                ends = positions[start : start + _GRAMS_AT_ONCE]
                ngrams = [ids[ends - lag] for lag in reversed(range(len(levels)))]
                yield _encode_packets(
                    levels[-1], ngrams, [np.ones(len(ends), np.uint8)]
                )

    def reencode(n: int, packets: pa.Table, stop: int) -> list[dict]:
        columns = _decode_packets(packets, n + row_width(n, len(levels)))
        return _encode_packets(levels[n - 1], columns[:n], columns[n:], stop=stop)

    packets = _map_to_packets(texts, build_packets)
    for n in range(len(levels), 0, -1):
        packets = _route_packets(packets, levels[n - 1].shards, partial(reencode, n))
        packets = _reduce_by_shard(
            packets, levels[n - 1].shards, _make_shard_merger(levels, n)
        )
    return np.reshape(
        _sum_totals(packets, NUM_TOTALS * len(levels)), (-1, NUM_TOTALS)
    ).tolist()
