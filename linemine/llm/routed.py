"""Distributed lookups in sharded hash tables that are too large for one machine.

Documents are materialized in numbered blocks, and each block emits one request per distinct hash
that it needs. Requests are shuffled by shard, so that a task serves all requests for a shard with
only that shard memory-mapped. The responses are then shuffled back by block.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linemine import storage
from linemine.llm import arrays
from linemine.llm.hash_arrays import ShardedHashTable
from linemine.llm.texts import select_id_and_text, iter_text_slices
from linemine.session import colocate_by_key, repartition_fixed

_LOOKUP_SCHEMA = "block long, table int, shard long, hash long"


def _assign_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` with a new ``block`` ID about every ``block_bytes`` bytes."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (other_cols, texts) in enumerate(
            iter_text_slices(batches, block_bytes), first_block_id
        ):
            columns = [np.full(len(texts), block_id), other_cols["doc_id"], texts]
            yield pa.record_batch(columns, ["block", "doc_id", "text"])

    blocks = select_id_and_text(docs).mapInArrow(
        add_block_ids, "block long, doc_id long, text string"
    )
    return storage.materialize(blocks, "blocks")


def _lookup_hashes(
    requests: DataFrame, tables: Sequence[ShardedHashTable]
) -> DataFrame:
    """Look up each request's hash and return the matching requests with their stored ``row``."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [table.reader(keep=False) for table in tables]
        for batch in batches:
            offsets = arrays.run_offsets(batch["table"].to_numpy())
            for group in (batch[start:end] for start, end in zip(offsets, offsets[1:])):
                rows = readers[group["table"][0].as_py()](
                    group["hash"].to_numpy().view(np.uint64)
                )
                responses = group.append_column(
                    "row", arrays.matrix_to_list_array(rows.astype(np.int64))
                )
                yield responses.filter(rows.any(axis=1))

    partitioned = colocate_by_key(requests, "table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    return partitioned.drop("key_hash").mapInArrow(
        lookup_partition, f"{_LOOKUP_SCHEMA}, row array<long>"
    )


@storage.stored("looked-up")
def map_with_lookups(
    docs: DataFrame,
    rounds: Sequence[Sequence[tuple[ShardedHashTable, int, Callable]]],
    transform: Callable[[pa.Array, list[Callable]], Sequence[np.ndarray]],
    output_schema: str,
    block_bytes: int,
) -> DataFrame:
    """Return ``doc_id`` and the ``output_schema`` columns computed by ``transform``.

    ``transform`` receives the texts and one reader per table. Each table is specified as a tuple of
    the table, its row width and its row decoder. Lookups in one round may depend on the results of
    earlier rounds. To collect a round's requests, ``transform`` is dry-run with readers that record
    the requested hashes and treat them all as missing.
    """
    blocks = _assign_blocks(docs, block_bytes)
    table_specs = [spec for round_specs in rounds for spec in round_specs]
    output_names = [column.split()[0] for column in output_schema.split(",")]

    def run_transform(
        block: pa.Table, responses: pa.Table, tracked_ids: range
    ) -> tuple[Sequence, dict]:
        requested = {table_id: [] for table_id in tracked_ids}

        def make_reader(table_id: int, width: int, decode: Callable) -> Callable:
            table_responses = responses.filter(pc.equal(responses["table"], table_id))
            rows = np.append(
                np.zeros(width, np.int64),
                arrays.flatten_list_array(table_responses["row"])[0],
            )
            keys, rows = table_responses["hash"].to_numpy(), decode(
                rows.view(np.uint64).reshape(-1, width)
            )

            def read(hashes: np.ndarray) -> np.ndarray:
                requested.get(table_id, []).append(hashes)
                return rows.take(
                    arrays.lookup_indices(keys, hashes.view(np.int64)) + 1, axis=0
                )

            return read

        readers = [
            make_reader(table_id, *spec[1:])
            for table_id, spec in enumerate(table_specs)
        ]
        return transform(block["text"].combine_chunks(), readers), requested

    def build_requests(
        tracked_ids: range, block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        parts = []
        for table_id, requested in run_transform(block, responses, tracked_ids)[
            1
        ].items():
            hashes = pc.unique(np.concatenate(requested)).to_numpy()
            shards = table_specs[table_id][0].shard_of(hashes)
            n = len(hashes)
            id_columns = pa.repeat(block["block"][0], n), np.full(n, table_id, np.int32)
            columns = [*id_columns, shards.view(np.int64), hashes.view(np.int64)]
            parts.append(pa.table(columns, ["block", "table", "shard", "hash"]))
        return pa.concat_tables(parts)

    def compute_output(block: pa.Table, responses: pa.Table) -> pa.Table:
        output_columns, _ = run_transform(block, responses, range(0))
        return pa.table([block["doc_id"], *output_columns], ["doc_id", *output_names])

    def cogroup_by_block(
        func: Callable, responses: DataFrame, schema: str
    ) -> DataFrame:
        grouped = (
            repartition_fixed(df, "block").groupBy("block")
            for df in (blocks, responses.drop("shard"))
        )
        return (
            next(grouped)
            .cogroup(next(grouped))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    resolved = blocks.sparkSession.createDataFrame(
        [], f"{_LOOKUP_SCHEMA}, row array<long>"
    )
    first_id = 0
    for round_specs in rounds:
        requests = cogroup_by_block(
            partial(build_requests, range(first_id, first_id + len(round_specs))),
            resolved,
            _LOOKUP_SCHEMA,
        )
        matches = _lookup_hashes(requests, [table for table, *_ in table_specs])
        resolved = resolved.union(storage.materialize(matches, "answers"))
        first_id = first_id + len(round_specs)
    return cogroup_by_block(compute_output, resolved, f"doc_id long, {output_schema}")
