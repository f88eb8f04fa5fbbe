"""Detect benchmark contamination: verbatim or edited copies of benchmark items in documents.

Each document is scanned with sliding windows about as long as the items. A window becomes a
candidate if its SimHash is close to that of an item's window. Candidates are verified by computing
the exact weighted Jaccard similarity of word shingles for the surrounding spans. The fingerprint
width and Hamming radius are derived from the threshold.

Items of similar length share a window size, and every window of that size in an item is indexed.
An item has at least as many windows as the stride of the document scan, so one of them is always
aligned with a document window and a verbatim copy is always found.

The benchmark is indexed in blocks, which are written to files that search tasks memory-map. A task
maps a bounded number of blocks and fingerprints each document once for all of them. A larger
benchmark needs several passes over the corpus. All passes use weights computed over the full
benchmark, so the results are the same.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm import arrays
from linemine.llm.mapped import mmap_arrays, write_arrays
from linemine.llm.simhash import (
    HammingIndex,
    Search,
    majority_bits,
    cumulative_bit_counts,
    expand_hashes,
    window_fingerprints,
)
from linemine.llm.texts import (
    Terms,
    filter_documents,
    map_documents,
    map_texts,
    tokenize_words,
    valid_utf8_text,
)
from linemine.operators.joins import lookup
from linemine.session import repartition_if_small

_MATCHES_SCHEMA = (
    "matches array<struct<item_id:long,similarity:double,first_word:long,n_words:long>>"
)
_STRIDE = 4
# A chunk's bit counts fit in the CPU cache, and batching chunks amortizes the cost of a search.
_CHUNK_SIZE = 1 << 12
_CHUNKS_PER_BATCH = 64
_EPSILON = 1e-9


def choose_window_size(n_shingles: int) -> int:
    """Return the largest window size that fits an item: 1, 3, ..., 9 or 8, 12, 16, 24, 32, 44, ..."""
    if n_shingles < 3 * _STRIDE - 1:
        return (n_shingles - 1) | 1
    size = 2 * _STRIDE
    while (
        next_size := math.ceil(size * 4 / 3 / _STRIDE) * _STRIDE
    ) + _STRIDE - 1 <= n_shingles:
        size = next_size
    return size


def _get_stride(size: int) -> int:
    return 1 if size % 2 else _STRIDE


def _build_window_indexes(items: Terms, search: Search) -> Iterator[np.ndarray]:
    """For each window size, yield the size, the windows' items and offsets, and the index arrays."""
    windows_by_size = defaultdict(list)
    for item, length in enumerate(items.sizes.tolist()):
        size = choose_window_size(length)
        bit_counts = cumulative_bit_counts(
            expand_hashes(items.of(item), search.words), size
        )
        fingerprints, offsets = np.unique(
            window_fingerprints(bit_counts, size), return_index=True, axis=0
        )
        windows_by_size[size].append(
            (fingerprints, np.full(len(fingerprints), item), offsets)
        )
    for size, parts in windows_by_size.items():
        fingerprints, *locations = map(np.concatenate, zip(*parts))
        yield from (
            np.array([size]),
            *locations,
            *HammingIndex.of(fingerprints, search.radius),
        )


def _iter_window_fingerprints(
    docs: Terms, sizes: list[int], fingerprint_words: int
) -> Iterator[tuple]:
    """Yield batches of ``(window size, fingerprints, document indices, window offsets)``.

    Each batch covers several chunks. Documents are padded so that each starts on a stride boundary.
    """
    padding = -docs.sizes % _STRIDE
    max_size = max(sizes)
    hashes = np.insert(docs.hashes, docs.offsets[1:].repeat(padding), 0)
    doc_offsets = arrays.sizes_to_offsets(docs.sizes + padding)
    lengths = docs.sizes
    chunk_size = max(_CHUNK_SIZE, max_size)
    buffers = defaultdict(list)
    for chunk_start, stride in product(
        range(0, len(hashes), chunk_size), set(map(_get_stride, sizes))
    ):
        expanded = expand_hashes(
            hashes[chunk_start : chunk_start + chunk_size + max_size + _STRIDE],
            fingerprint_words,
        )
        bit_counts = cumulative_bit_counts(expanded, max_size, stride)
        starts = np.arange(
            chunk_start, min(chunk_start + chunk_size, len(hashes)), stride
        )
        doc_indices = doc_offsets.searchsorted(starts, "right") - 1
        starts -= doc_offsets[doc_indices]
        remaining = lengths[doc_indices] - starts
        first_windows = np.flatnonzero(starts == 0)
        for size in (size for size in sizes if _get_stride(size) == stride):
            fingerprints = window_fingerprints(bit_counts, size, stride)
            in_bounds = remaining >= size
            fingerprints = fingerprints.compress(in_bounds[: len(fingerprints)], axis=0)
            buffers[size].append(
                (fingerprints, doc_indices[in_bounds], starts[in_bounds])
            )
            # Fingerprint a document shorter than the window size as a single window.
            if len(short_windows := first_windows[remaining[first_windows] < size]):
                short_lengths = remaining[short_windows]
                doc_fingerprints = majority_bits(
                    bit_counts[short_windows],
                    bit_counts[short_windows - short_lengths // -stride],
                    short_lengths[:, None],
                )
                buffers[size].append(
                    (
                        doc_fingerprints,
                        doc_indices[short_windows],
                        starts[short_windows],
                    )
                )
            if len(
                buffers[size]
            ) >= _CHUNKS_PER_BATCH or chunk_start + chunk_size >= len(hashes):
                yield size, *map(np.concatenate, zip(*buffers.pop(size)))


class _BenchmarkSearcher:
    """Searches a memory-mapped benchmark index within one task.

    If ``keep`` is true, the executor may cache the mapped blocks.
    """

    def __init__(self, index: "BenchmarkIndex", keep: bool):
        self.index = index
        self.blocks = []
        self.windows = defaultdict(list)
        self.common = [mmap_arrays(file) for file in index.weight_files]
        for block, file in enumerate(index.item_files):
            ids, id_is_null, hashes, offsets, *window_arrays = mmap_arrays(file, keep)
            self.blocks.append((ids, id_is_null, Terms(hashes, offsets)))
            for (size,), items, starts, *index_arrays in batched(
                window_arrays, 3 + len(HammingIndex._fields)
            ):
                self.windows[int(size)].append(
                    (block, items, starts, HammingIndex(*index_arrays))
                )

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        item_counts = np.ones(len(shingles))
        for common_shingles, counts in self.common:
            positions = common_shingles.searchsorted(shingles).clip(
                max=len(common_shingles) - 1
            )
            item_counts = np.where(
                common_shingles[positions] == shingles, counts[positions], item_counts
            )
        return np.log((1 + self.index.n_items) / item_counts)

    def candidates(self, docs: Terms) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate matches as ``(block, document, item, bucket)``.

        The bucket is the item's estimated start in the document, floor-divided by its length.
        """
        search = self.index.search
        for size, fingerprints, doc_indices, starts in _iter_window_fingerprints(
            docs, list(self.windows), search.words
        ):
            for block, items, offsets, hamming_index in self.windows[size]:
                query_rows, index_rows = hamming_index.search(fingerprints, search)
                hit_items = items[index_rows]
                item_bounds = self.blocks[block][-1].offsets
                buckets = (starts[query_rows] - offsets[index_rows]) // (
                    item_bounds[hit_items + 1] - item_bounds[hit_items]
                )
                hits = np.stack((doc_indices[query_rows], hit_items, buckets))
                unique_indices = np.unique(
                    arrays.hash_columns(hits.view(np.uint64)), return_index=True
                )[1]
                yield from (
                    (block, *hit) for hit in sorted(hits[:, unique_indices].T.tolist())
                )

    def best_span(
        self, doc: np.ndarray, item: np.ndarray, bucket: int, best: tuple
    ) -> tuple:
        """Return the maximum ``(similarity, -start, size)`` of ``best`` and the spans near ``bucket``.

        The weight a span shares with the item gives an upper bound on its similarity, which prunes
        most exact comparisons.
        """
        size = len(item)
        starts = np.arange(bucket * size - size // 2, (bucket + 1) * size + size // 2)
        if best >= (1, -starts[0]):
            return best
        begins = starts.clip(0, len(doc))
        ends = (starts + size).clip(0, len(doc))
        region, begins, ends = (
            doc[begins[0] : ends[-1]],
            begins - begins[0],
            ends - begins[0],
        )
        all_shingles = np.concatenate((region, item))
        weights = dict(zip(all_shingles.tolist(), self.weights(all_shingles).tolist()))
        region_shingles = region.tolist()
        item_shingles = set(item.tolist())

        def sum_weights(shingles: set[int]) -> float:
            return math.fsum(map(weights.get, shingles))

        cumulative_overlap = np.cumsum(
            [
                0,
                *(
                    weights[shingle] * (shingle in item_shingles)
                    for shingle in region_shingles
                ),
            ]
        )
        upper_bounds = (
            cumulative_overlap[ends] - cumulative_overlap[begins]
        ) / sum_weights(item_shingles)
        for i in np.argsort(-upper_bounds).tolist():
            if upper_bounds[i] + _EPSILON < best[0] or not upper_bounds[i]:
                break
            span_shingles = set(region_shingles[begins[i] : ends[i]])
            similarity = sum_weights(span_shingles & item_shingles) / sum_weights(
                span_shingles | item_shingles
            )
            best = max(best, (similarity, -int(starts[i]), int(ends[i] - begins[i])))
        return best

    def matches(self, texts: pa.Array, threshold: float) -> list[list[tuple]]:
        """Return the best span of each matching item per text, by weighted Jaccard similarity."""
        shingle_words = self.index.shingle_words
        matches = [[] for _ in range(len(texts))]
        best_spans = {}
        docs = tokenize_words(texts).shingles(shingle_words)
        no_match = (threshold - _EPSILON, -math.inf)
        for block, doc, item, bucket in self.candidates(docs) if self.blocks else ():
            key = (doc, block, item)
            item_shingles = self.blocks[block][-1].of(item)
            best_spans[key] = self.best_span(
                docs.of(doc), item_shingles, bucket, best_spans.get(key, no_match)
            )
        for (doc, block, item), span in best_spans.items():
            if span != no_match:
                (similarity, neg_start, size), (ids, id_is_null, _) = (
                    span,
                    self.blocks[block],
                )
                item_id = None if id_is_null[item] else int(ids[item])
                matches[doc].append(
                    (item_id, similarity, max(-neg_start, 0), size + shingle_words - 1)
                )
        return matches


@dataclass(frozen=True)
class BenchmarkIndex:
    """An on-disk index of ``n_items`` benchmark items, with counts of the shingles they share."""

    item_files: list[str]
    weight_files: list[str]
    n_items: int
    shingle_words: int
    threshold: float
    search: Search
    mapped_blocks: int

    @property
    def passes(self) -> int:
        """The number of passes over the corpus needed to search all blocks."""
        return max(math.ceil(len(self.item_files) / self.mapped_blocks), 1)

    def _matcher(
        self, threshold: float | None, keep: bool = True
    ) -> Callable[[pa.Array], list]:
        cached_searcher = []

        def find_matches(texts: pa.Array) -> list[list[tuple]]:
            if not cached_searcher:
                cached_searcher.append(_BenchmarkSearcher(self, keep))
            return cached_searcher[0].matches(
                texts, self.threshold if threshold is None else threshold
            )

        return find_matches

    def find(self, docs: DataFrame, threshold: float | None = None) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, the maximum ``similarity`` and ``matches`` per row.

        Each match identifies an item that reaches the threshold and its best span, measured in
        words, with ties going to the earliest span. ``threshold`` overrides the index's threshold,
        but recall drops below the value the index was built for. Case and punctuation are ignored.
        A null or empty text matches nothing and has similarity 0. Texts are never truncated or
        shuffled. Other columns are ignored regardless of their names, and empty input returns no
        rows.
        """
        if self.passes > 1:
            results = _join_matches(docs, F.col("doc_id").cast("long"), self, threshold)
            results = results.selectExpr(
                "row AS doc_id", "coalesce(matches, array()) AS matches"
            )
        else:
            matcher = self._matcher(threshold)
            results = map_documents(
                docs, lambda texts: [matcher(texts)], _MATCHES_SCHEMA
            )
        return results.selectExpr(
            "doc_id",
            "size(matches) > 0 AS contaminated",
            "coalesce(array_max(matches.similarity), 0) AS similarity",
            "array_sort(matches) AS matches",
        )

    def keep_clean(self, docs: DataFrame, threshold: float | None = None) -> DataFrame:
        """Return the rows for which ``find`` reports no matches, unchanged."""
        if self.passes > 1:
            joined = _join_matches(docs, F.struct("*"), self, threshold)
            return joined.filter("matches IS NULL").select("row.*")
        matcher = self._matcher(threshold)
        return filter_documents(
            docs, lambda texts: np.array([not matches for matches in matcher(texts)])
        )


@storage.stored("leaks")
def _find_contamination(
    texts: DataFrame, index: BenchmarkIndex, threshold: float | None
) -> DataFrame:
    """Return the ``matches`` of each contaminated ``digest``. Passes run sequentially."""

    def run_pass(files: tuple[str, ...]) -> DataFrame:
        matcher = replace(index, item_files=list(files))._matcher(threshold, keep=False)
        matched = map_texts(
            texts, lambda batch: [matcher(batch)], _MATCHES_SCHEMA
        ).filter("size(matches) > 0")
        deduplicated = matched.withColumn("matches", F.array_sort("matches")).distinct()
        return storage.materialize(deduplicated, "pass")

    all_matches = reduce(
        DataFrame.union, map(run_pass, batched(index.item_files, index.mapped_blocks))
    )
    return all_matches.groupBy("digest").agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )


def _join_matches(
    docs: DataFrame, row: Column, index: BenchmarkIndex, threshold: float | None
) -> DataFrame:
    """Return each document's ``row`` and its ``matches``, or null if it has none.

    The join key is a digest of the text, because document ids may not be unique.
    """
    digest = F.unhex(F.sha2(valid_utf8_text(), 256)).alias("digest")
    contaminated = _find_contamination(
        repartition_if_small(docs.select(digest, valid_utf8_text())), index, threshold
    )
    return lookup(docs.select(digest, row.alias("row")), contaminated, "digest")


def _write_index_blocks(
    df: DataFrame,
    key: str,
    n_blocks: int,
    prefix: str,
    build_arrays: Callable[[pa.Table], Iterator],
) -> list[str]:
    """Hash-partition rows into blocks, write each block's arrays in a task and return the paths."""

    def write_block(table: pa.Table) -> pa.Table:
        file = f"{prefix}-{table['block'][0].as_py():06d}.arrow"
        write_arrays(file, build_arrays(table))
        return pa.table({"file": [file]})

    blocks = df.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks)))
    blocks = blocks.repartition(n_blocks, "block").groupBy("block")
    return sorted(
        row.file for row in blocks.applyInArrow(write_block, "file string").collect()
    )


def index_benchmark(
    benchmark: DataFrame,
    *,
    shingle_words: int = 2,
    threshold: float = 0.6,
    recall: float = 0.98,
    block_shingles: int = 100_000,
    mapped_blocks: int = 16,
) -> BenchmarkIndex:
    """Index the ``text`` of every ``item_id``, with about ``block_shingles`` shingles per task.

    The index is tuned to achieve roughly ``recall`` for copies whose similarity equals
    ``threshold``, and higher recall for closer copies. Its files take about a kilobyte per shingle,
    and a task memory-maps at most ``mapped_blocks`` of them. Only the weights are mapped in full,
    at 16 bytes per shingle that occurs in more than one item.

    Shingles have the IDF weight ``log((1 + items) / items containing the shingle)`` over the full
    benchmark, so a prompt shared by many items contributes little. Items with identical words are
    deduplicated, keeping the smallest id. An item that is null or shorter than one shingle matches
    nothing.
    """
    if mapped_blocks < 1:
        raise ValueError("a task must map at least one block")
    search = Search.for_similarity(threshold, recall)

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        shingles = tokenize_words(texts).shingles(shingle_words)
        return [arrays.to_list_array(shingles.hashes.view(np.int64), shingles.offsets)]

    def build_item_arrays(items: pa.Table) -> Iterator[np.ndarray]:
        ids, (hashes, offsets) = items["item_id"], arrays.flatten_list_array(
            items["shingles"]
        )
        yield from (
            ids.fill_null(0).to_numpy(),
            ids.is_null().to_numpy().view(np.uint8),
        )
        yield from (hashes.view(np.uint64), offsets)
        yield from _build_window_indexes(Terms(hashes.view(np.uint64), offsets), search)

    def build_weight_arrays(shingle_counts: pa.Table) -> Iterator[np.ndarray]:
        shingles = shingle_counts["shingle"].to_numpy().view(np.uint64)
        return (
            column[shingles.argsort()]
            for column in (shingles, shingle_counts["count"].to_numpy())
        )

    rows = benchmark.select(F.col("item_id").cast("long"), valid_utf8_text())
    rows = map_texts(rows, compute_shingles, "shingles array<long>").filter(
        "size(shingles) > 0"
    )
    deduplicated = rows.groupBy("shingles").agg(F.min("item_id").alias("item_id"))
    index_dir = storage.create_scratch_dir(benchmark.sparkSession, "benchmark")
    with storage.materialized(deduplicated, "items") as items:
        n_items, n_shingles = items.selectExpr(
            "count(*)", "coalesce(sum(size(shingles)), 0)"
        ).first()
        item_shingles = items.select(
            F.explode(F.array_distinct("shingles")).alias("shingle")
        )
        shared_shingles = item_shingles.groupBy("shingle").count().filter("count > 1")
        n_blocks = 1 + n_shingles // block_shingles
        item_files = _write_index_blocks(
            items, "shingles", n_blocks, f"{index_dir}/items", build_item_arrays
        )
        weight_files = _write_index_blocks(
            shared_shingles,
            "shingle",
            n_blocks,
            f"{index_dir}/weights",
            build_weight_arrays,
        )
    settings = shingle_words, threshold, search, mapped_blocks
    return BenchmarkIndex(item_files, weight_files, n_items, *settings)
