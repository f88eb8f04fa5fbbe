"""Count gram overlaps between pages and all editions without materializing page-edition pairs.

Editions are partitioned into buckets of bounded size. A task indexes one bucket at a time and
streams the stored pages against the index. Compute grows with pages times editions, but only each
bucket's best match for a page is shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.segments import counted_out
from linemine.operators.bundles import by_bucket
from linemine.storage import task_filesystem

_POSTINGS_PER_BUCKET = 1 << 21
_PAIR_BATCH_SIZE = 1 << 20
_PAGE_BATCH_SIZE = 512
_BEST_EDITION_SCHEMA = pa.schema(
    {"doc": pa.int64(), "src_doc": pa.int64(), "overlap": pa.int64()}
)


class _InvertedIndex:
    """Inverted index from gram to editions for one bucket."""

    def __init__(self, held: pa.Table):
        held = held.sort_by("gram")
        self.editions, self._columns = np.unique(
            held["src_doc"].to_numpy(), return_inverse=True
        )
        self._grams, self._starts, self._counts = np.unique(
            held["gram"].to_numpy(), return_index=True, return_counts=True
        )

    def best(self, pages: pa.RecordBatch) -> pa.RecordBatch:
        """Return each page's best edition in this bucket, if it reaches the page's ``overlap``."""
        grams = pages["grams"].flatten().to_numpy()
        num_editions = len(self.editions)
        row_offsets = np.repeat(
            np.arange(len(pages)) * num_editions,
            pages["grams"].value_lengths().to_numpy(),
        )
        gram_idx = np.searchsorted(self._grams[:-1], grams)
        is_hit = self._grams[gram_idx] == grams
        row_offsets = row_offsets[is_hit]
        starts = self._starts[gram_idx[is_hit]]
        counts = self._counts[gram_idx[is_hit]]
        splits = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
        overlaps = np.zeros(len(pages) * num_editions, np.int64)
        for chunk in map(slice, [0, *splits], [*splits, None]):
            hit_idx, positions = counted_out(counts[chunk])
            cells = (
                row_offsets[chunk][hit_idx]
                + self._columns[starts[chunk][hit_idx] + positions]
            )
            overlaps += np.bincount(cells, minlength=len(overlaps))
        overlaps = overlaps.reshape(-1, num_editions)
        columns = [
            pages["doc"],
            self.editions[overlaps.argmax(1)],
            max_overlap := overlaps.max(1),
        ]
        return pa.record_batch(columns, schema=_BEST_EDITION_SCHEMA).filter(
            max_overlap >= pages["overlap"].to_numpy()
        )


def find_best_editions(
    queries: DataFrame, held: DataFrame, staging_dir: str
) -> DataFrame:
    """For each ``doc``, find the edition sharing the most grams. Ties go to the lowest ``src_doc``.

    ``overlap`` in ``queries`` is a lower bound that some edition is known to reach. ``queries`` is
    written to ``staging_dir``, which must be readable from the executors.
    """
    pages_path = f"{staging_dir}/pages"
    grams = F.expr("sort_array(collect_list(gram)) AS grams")
    queries.groupBy("doc", "overlap").agg(grams).write.parquet(pages_path)
    filenames = storage.list_dir(queries.sparkSession, pages_path)

    def scan_bucket(table: pa.Table) -> pa.Table:
        (fs, path), index, results = (
            task_filesystem(pages_path),
            _InvertedIndex(table),
            [],
        )
        batch_size = min(_PAGE_BATCH_SIZE, 1 + _PAIR_BATCH_SIZE // len(index.editions))
        for name in (name for name in filenames if not name.startswith(("_", "."))):
            with pq.ParquetFile(
                f"{path}/{name}", filesystem=fs, buffer_size=1 << 20
            ) as file:
                results += filter(
                    len,
                    map(index.best, file.iter_batches(batch_size, use_threads=False)),
                )
        return pa.Table.from_batches(results, _BEST_EDITION_SCHEMA).combine_chunks()

    held = held.select("gram", "src_doc")
    schema = "doc bigint, src_doc bigint, overlap bigint"
    candidates = by_bucket(
        held, ["src_doc"], 1 + held.count() // _POSTINGS_PER_BUCKET, scan_bucket, schema
    )
    return candidates.groupBy("doc").agg(
        F.expr("min(struct(-overlap, src_doc)).src_doc AS src_doc")
    )
