"""Store token ids in raw binary shards, indexed by document with a minimal perfect hash.

A store is a directory. All numbers in its binary files are little-endian::

    shard-<n>.bin   token ids only, 16-bit if the vocabulary allows, ordered by doc_id
    index-<n>.bin   perfect hash pilots for one partition of the keys, then one entry per slot
    keys/           doc_id and copy of every document, as Parquet
    manifest.json   the token id dtype, and the size and CRC-32 of each file; written last

An index entry holds the key's 64-bit fingerprint, used to reject missing keys, and the document's
shard, offset and token count. Reading any document takes three small reads at any store size.
"""

import json
import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.rowwise import make_row_udf
from linemine.llm import arrays
from linemine.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from linemine.llm.texts import select_id_and_text, iter_text_slices
from linemine.llm.tokens import TOKEN_ID_DTYPE, max_token_id, broadcast_encoder
from linemine.operators.joins import lookup
from linemine.session import colocate_by_key, repartition_fixed, get_parallelism
from linemine.storage import task_filesystem

MANIFEST_FILE = "manifest.json"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)

_KEY_SCHEMA = "doc_id long, copy long"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard long, offset long, start long, n_tokens long"
_SLICE_BYTES = 4 << 20
_TOKENS_PER_READ = 1 << 20


def _hash_keys(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return two hashes per key, the second being its fingerprint. No two keys collide on both."""
    doc_ids = keys["doc_id"]
    tags = (2 * keys["copy"].to_numpy() + np.asarray(doc_ids.is_null())).view(np.uint64)
    primary_hash = arrays.hash_columns(
        [tags, doc_ids.fill_null(0).to_numpy().view(np.uint64)]
    )
    return np.column_stack((primary_hash, arrays.hash_columns([tags], primary_hash)))


def _with_index_partition(keys: DataFrame, n_partitions: int) -> DataFrame:
    @F.arrow_udf("long")
    def compute_partition(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        hashes = _hash_keys(pa.record_batch({"doc_id": doc_ids, "copy": copies}))
        return pa.array(hashes[:, 0] % np.uint64(n_partitions), pa.int64())

    return keys.withColumn("part", compute_partition("doc_id", "copy"))


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[key_col].to_numpy()
        bounds = arrays.run_offsets(values)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield int(values[start]), batch[start:end]


def _file_name(kind: str, file_num: int) -> str:
    return f"{kind}-{file_num:06d}.bin"


def _file(folder: str, kind: str, file_num: int) -> tuple:
    return task_filesystem(f"{folder}/{_file_name(kind, file_num)}")


def _problem(uri: str, size: int, checksum: int) -> str | None:
    fs, path = task_filesystem(uri)
    if (actual_size := fs.get_file_info(path).size) != size:
        return "missing" if actual_size is None else "size"
    actual_checksum = 0
    with fs.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_SLICE_BYTES):
            actual_checksum = zlib.crc32(chunk, actual_checksum)
    return None if actual_checksum == checksum else "content"


@contextmanager
def _open_atomic_writer(
    folder: str, kind: str, file_num: int
) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so failed or duplicate tasks are safe."""
    fs, path = _file(folder, kind, file_num)
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp_path, compression=None) as stream:
        yield stream
    fs.move(tmp_path, path)


@contextmanager
def _open_reader(
    folder: str, kind: str, file_num: int
) -> Iterator[Callable[..., np.ndarray]]:
    """Yield a function that reads ``count`` values of ``dtype`` at a byte offset in the file."""
    fs, path = _file(folder, kind, file_num)
    with fs.open_input_file(path) as stream:

        def read(dtype: np.dtype, count: int, byte_offset: int) -> np.ndarray:
            return np.frombuffer(
                stream.read_at(int(count) * dtype.itemsize, int(byte_offset)),
                dtype,
                count,
            )

        yield read


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, holding token counts per shard and key counts per index partition."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    part_keys: list[int]
    checksums: dict[str, list[int]]
    """The CRC-32 of each ``shard`` and each ``index`` partition."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TokenStore":
        manifest = storage.read_text_file(spark, f"{folder}/{MANIFEST_FILE}")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no complete token store")
        return cls(storage.qualify_path(spark, folder), **json.loads(manifest))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Needs no SparkSession, so data loaders can call it."""
        key = {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        hashes = _hash_keys(pa.record_batch(key))
        id_type = np.dtype(self.id_type)
        partition = int(hashes[0, 0]) % len(self.part_keys)
        if not (n_keys := self.part_keys[partition]):
            return None
        with _open_reader(self.folder, "index", partition) as read:
            pilot = read(
                PILOT_DTYPE,
                1,
                compute_buckets(hashes, n_keys)[0] * PILOT_DTYPE.itemsize,
            )
            slot = compute_slots(hashes, pilot, n_keys)[0]
            (entry,) = read(
                INDEX_ENTRY_DTYPE,
                1,
                bucket_count(n_keys) * PILOT_DTYPE.itemsize
                + slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        if entry["fingerprint"] != hashes[0, 1]:
            return None
        with _open_reader(self.folder, "shard", entry["shard"]) as read:
            return read(id_type, entry["n_tokens"], entry["offset"] * id_type.itemsize)

    @cached_property
    def shard_starts(self) -> np.ndarray:
        """The global token offset of each shard, followed by the total token count."""
        return arrays.sizes_to_offsets(self.shard_tokens)

    def span(self, start: int, length: int) -> np.ndarray:
        """Return ``length`` token ids from ``start``, crossing document and shard boundaries.

        The result is truncated at the end of the store. Data loaders can use this to read training
        windows without a SparkSession or the index.
        """
        if min(start, length) < 0:
            raise ValueError("a span's start and length must not be negative")
        id_type = np.dtype(self.id_type)
        shard_starts = self.shard_starts
        chunks = [np.empty(0, id_type)]
        end = min(start + length, shard_starts[-1])
        while start < end:
            shard = shard_starts.searchsorted(start, "right") - 1
            count = min(end, shard_starts[shard + 1]) - start
            with _open_reader(self.folder, "shard", shard) as read:
                chunks.append(
                    read(
                        id_type, count, (start - shard_starts[shard]) * id_type.itemsize
                    )
                )
            start += count
        return np.concatenate(chunks)

    def damaged_files(self, spark: SparkSession) -> DataFrame:
        """Return each binary ``file`` that does not match the manifest, e.g. after a failed copy.

        ``problem`` is ``missing``, ``size`` or ``content``. Tasks stream each file in full.
        """
        expected_sizes = {
            "shard": [n * np.dtype(self.id_type).itemsize for n in self.shard_tokens],
            "index": [
                n
                and bucket_count(n) * PILOT_DTYPE.itemsize
                + n * INDEX_ENTRY_DTYPE.itemsize
                for n in self.part_keys
            ],
        }
        expected_files = [
            (_file_name(kind, file_num), size, self.checksums[kind][file_num])
            for kind in expected_sizes
            for file_num, size in enumerate(expected_sizes[kind])
            if size
        ]
        files = repartition_fixed(
            spark.createDataFrame(
                expected_files, "file string, size long, checksum long"
            )
        )
        uri = F.concat(F.lit(f"{self.folder}/"), "file")
        problem = make_row_udf(_problem, "string")(uri, "size", "checksum")
        return files.select("file", problem.alias("problem")).dropna()

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id`` and ``copy`` for all documents."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.folder}/keys")

    def locate(self, keys: DataFrame, copy_col: str | None = None) -> DataFrame:
        """Return ``shard``, in-shard ``offset`` and ``n_tokens`` for each row with a stored ``doc_id``.

        ``start`` is the document's global token offset. ``copy_col`` optionally names a column that
        selects among documents sharing an id. Keys are shuffled to their index partition; the index
        itself is never shuffled.
        """
        folder = self.folder
        key_counts = self.part_keys
        shard_starts = self.shard_starts

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_partition = None
            for partition, key_batch in _split_batches_by_key(batches, "part"):
                if not (n_keys := key_counts[partition]):
                    continue
                if partition != loaded_partition:
                    with _open_reader(folder, "index", partition) as read:
                        pilots = read(PILOT_DTYPE, bucket_count(n_keys), 0)
                        loaded_partition, entries = partition, read(
                            INDEX_ENTRY_DTYPE, n_keys, pilots.nbytes
                        )
                hashes = _hash_keys(key_batch)
                candidates = entries[
                    compute_slots(
                        hashes, pilots[compute_buckets(hashes, n_keys)], n_keys
                    )
                ]
                shard = candidates["shard"]
                offset = candidates["offset"]
                location_cols = (
                    shard,
                    offset,
                    shard_starts[shard] + offset,
                    candidates["n_tokens"],
                )
                columns = [
                    key_batch["doc_id"],
                    key_batch["copy"],
                    *(col.astype(np.int64) for col in location_cols),
                ]
                names = ["doc_id", "copy", "shard", "offset", "start", "n_tokens"]
                yield pa.record_batch(columns, names).filter(
                    candidates["fingerprint"] == hashes[:, 1]
                )

        copy_expr = F.lit(0) if copy_col is None else keys[copy_col]
        lookup_keys = keys.select(
            keys["doc_id"].cast("long"), copy_expr.cast("long").alias("copy")
        )
        partitioned = colocate_by_key(
            _with_index_partition(lookup_keys.filter("copy >= 0"), len(key_counts)),
            "part",
        )
        return partitioned.sortWithinPartitions("part").mapInArrow(
            probe_index, _LOCATION_SCHEMA
        )

    def fetch(self, keys: DataFrame, copy_col: str | None = None) -> DataFrame:
        """Return the ``locate`` rows with their token ``ids`` as little-endian uint32 bytes."""
        folder = self.folder
        id_type = np.dtype(self.id_type)

        def read_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, batch in _split_batches_by_key(batches, "shard"):
                offsets = batch["offset"].to_numpy()
                sizes = batch["n_tokens"].to_numpy()
                # Coalesce documents that are contiguous in the file into a single read.
                starts_new_read = (offsets[1:] != (offsets + sizes)[:-1]) | np.diff(
                    offsets // _TOKENS_PER_READ
                )
                read_bounds = [0, *np.flatnonzero(starts_new_read) + 1, len(batch)]
                with _open_reader(folder, "shard", shard) as read:
                    for start, end in zip(read_bounds, read_bounds[1:]):
                        doc_bounds = arrays.sizes_to_offsets(sizes[start:end])
                        token_ids = read(
                            id_type, doc_bounds[-1], offsets[start] * id_type.itemsize
                        )
                        doc_bytes = map(
                            np.ndarray.tobytes,
                            np.split(
                                token_ids.astype(TOKEN_ID_DTYPE), doc_bounds[1:-1]
                            ),
                        )
                        yield batch[start:end].append_column(
                            "ids", pa.array(doc_bytes, pa.binary())
                        )

        locations = repartition_fixed(
            self.locate(keys, copy_col),
            "shard",
            F.expr(f"offset div {_TOKENS_PER_READ}"),
        )
        sorted_df = locations.sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(read_token_ids, f"{_LOCATION_SCHEMA}, ids binary")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the result of ``fetch`` for all documents."""
        return self.fetch(self.keys(spark), "copy")


def _write_shards(
    docs: DataFrame,
    folder: str,
    encode: Callable,
    end_id: int,
    id_type: str,
    n_shards: int,
) -> DataFrame:
    """Write one shard per range partition and return each document's location and ``rank`` in it.

    ``checksum`` is a running CRC-32, so its value on a shard's last document covers the whole file.
    """
    names = ["doc_id", "shard", "rank", "offset", "n_tokens", "checksum"]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        rank = 0
        tokens_written = 0
        checksum = 0
        with _open_atomic_writer(folder, "shard", shard) as stream:
            for other_cols, texts in iter_text_slices(batches, _SLICE_BYTES):
                token_ids, offsets = arrays.flatten_list_array(encode(texts))
                stream.write(
                    token_ids := np.insert(
                        token_ids.astype(id_type), offsets[1:], end_id
                    )
                )
                checksum = zlib.crc32(token_ids, checksum)
                offsets = tokens_written + offsets + np.arange(len(offsets))
                location_cols = (
                    np.full(len(texts), shard),
                    rank + np.arange(len(texts)),
                    offsets[:-1],
                )
                columns = [other_cols["doc_id"], *location_cols, np.diff(offsets)]
                yield pa.record_batch([*columns, np.full(len(texts), checksum)], names)
                rank, tokens_written = rank + len(texts), offsets[-1]
        pa.default_memory_pool().release_unused()

    # Range partitioning on doc_id alone would send all rows of a heavily duplicated id to one task.
    sorted_df = docs.selectExpr(
        "*", "xxhash64(text) AS content", "spark_partition_id() AS origin"
    )
    sorted_df = sorted_df.repartitionByRange(n_shards, "doc_id", "content", "origin")
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(
        write_shard, ", ".join(f"{name} long" for name in names)
    )


def _number_duplicate_ids(locations: DataFrame, shard_rows: list[int]) -> DataFrame:
    """Number the documents sharing each id from 0. They are contiguous but may span shards."""
    row_offsets = arrays.sizes_to_offsets(shard_rows)

    @F.arrow_udf("long")
    def get_row_offset(shards: pa.Array) -> pa.Array:
        return pa.array(row_offsets[shards.to_numpy()])

    keyed = locations.withColumn("key", F.struct("doc_id"))
    key_stats = keyed.groupBy("key").agg(
        F.expr("min((shard, rank)) first"), F.expr("count(*) n")
    )
    with_first = lookup(keyed, key_stats.filter("n > 1").drop("n"), "key")
    with_first = with_first.withColumn(
        "first", F.expr("coalesce(first, (shard, rank))")
    )
    copy_expr = (
        get_row_offset("shard")
        - get_row_offset("first.shard")
        + F.expr("rank - first.rank")
    )
    return with_first.select(
        "doc_id", copy_expr.alias("copy"), "shard", "offset", "n_tokens"
    )


def _collect_file_totals(totals: DataFrame, n_files: int) -> list[list[int]]:
    """Collect each value column as a list indexed by file number (column 0), with 0 if absent."""
    columns = np.zeros((len(totals.columns) - 1, n_files), np.int64)
    for file_num, *values in totals.collect():
        columns[:, file_num] = values
    return columns.tolist()


def _write_index(
    locations: DataFrame, folder: str, n_partitions: int
) -> list[list[int]]:
    """Write a perfect hash index per hash partition of the keys. Return key counts and checksums."""

    def write_partition(table: pa.Table) -> pa.Table:
        partition = table["part"][0].as_py()
        hashes = _hash_keys(table)
        n_keys = len(table)
        pilots = find_pilots(hashes)
        entries = np.empty(n_keys, INDEX_ENTRY_DTYPE)
        slots = compute_slots(hashes, pilots[compute_buckets(hashes, n_keys)], n_keys)
        entries["fingerprint"][slots] = hashes[:, 1]
        for name in INDEX_ENTRY_DTYPE.names[1:]:
            entries[name][slots] = table[name].to_numpy()
        with _open_atomic_writer(folder, "index", partition) as stream:
            stream.write(content := pilots.tobytes() + entries.tobytes())
        return pa.table(
            {"part": [partition], "n": [n_keys], "checksum": [zlib.crc32(content)]}
        )

    grouped = repartition_fixed(
        _with_index_partition(locations, n_partitions), "part"
    ).groupBy("part")
    return _collect_file_totals(
        grouped.applyInArrow(write_partition, "part long, n long, checksum long"),
        n_partitions,
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_text_bytes: int = 256 << 20,
    index_keys: int = 1 << 16,
) -> TokenStore:
    """Tokenize every document, append ``end_id``, and store the tokens under its ``doc_id``.

    Shards have roughly equal document counts and average at most ``shard_text_bytes`` of text. Each
    index partition holds about ``index_keys`` keys. Existing folder contents are moved to a backup.

    A null or empty text is stored as just ``end_id``, and texts are never truncated. Every row is
    stored: rows that share an id are distinguished by ``copy``, numbered from 0 in a deterministic
    order of their texts, and a null id is a valid key that sorts first. Other columns are ignored
    regardless of their names, and empty input produces an empty store.
    """
    n_docs, text_bytes = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    n_shards = max(math.ceil(text_bytes / shard_text_bytes), get_parallelism(spark))
    id_type = "<u2" if max(max_token_id(tokenizer_file), end_id) < 1 << 16 else "<u4"
    storage.move_to_backup(spark, folder)
    storage.make_dir(spark, folder)
    folder = storage.qualify_path(spark, folder)
    encode = broadcast_encoder(spark, tokenizer_file)
    written_df = _write_shards(docs, folder, encode, end_id, id_type, n_shards)
    with storage.materialized(written_df, "places") as locations:
        shard_aggs = F.count("*"), F.sum("n_tokens"), F.max_by("checksum", "rank")
        shard_rows, shard_tokens, shard_checksums = _collect_file_totals(
            locations.groupBy("shard").agg(*shard_aggs), n_shards
        )
        locations = _number_duplicate_ids(locations, shard_rows)
        locations.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        key_counts, index_checksums = _write_index(
            locations, folder, n_docs // index_keys + 1
        )
    store = TokenStore(
        folder,
        id_type,
        shard_tokens,
        key_counts,
        dict(shard=shard_checksums, index=index_checksums),
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    storage.write_text_file(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
    return store
