"""Test token store round trips and the perfect hash used by the store's index."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from linemine.llm import perfect_hash
from linemine.llm.queries import get_tokenizer_path
from linemine.llm.token_store import TokenStore, write_token_store
from tests.llm.support import documents, make_edge_case_rows, paragraph
from tests.support import assert_rows_equal


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 70_000])
def test_perfect_hash_is_minimal_and_collision_free(n):
    keys = np.random.default_rng(n).integers(0, 2**64, (n, 2), np.uint64)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n)], n
    )
    assert np.array_equal(np.sort(slots), np.arange(n))
    assert np.array_equal(perfect_hash.find_pilots(keys[::-1]), pilots)


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"),
    [("word_bpe_49k.json", 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_round_trip(spark, tmp_path, name, end_id, id_type):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        (7 * n - 500, paragraph(n, 1 + n % 4)) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(-(2**63), "least"), (2**63 - 1, "greatest"), (None, None)]
    rows += [(0, f"one of many, number {n % 3}") for n in range(200)]
    docs_df = documents(spark, rows).repartition(5)
    options = dict(shard_text_bytes=90_000, index_keys=50)
    write_token_store(
        docs_df, str(tmp_path / "store"), tokenizer_path, end_id=end_id, **options
    )
    store = TokenStore.load(spark, str(tmp_path / "store"))
    stored_rows = store.read(spark).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert_rows_equal(
        [(row.doc_id, token_ids) for row, token_ids in zip(stored_rows, ids)], expected
    )
    keys = [(row.doc_id is not None, row.doc_id, row.copy) for row in stored_rows]
    assert (
        keys == sorted(set(keys))
        and len({row.shard for row in stored_rows if row.doc_id == 0}) > 1
    )
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()

    shard_bytes = b"".join(map(Path.read_bytes, sorted(tmp_path.glob("store/shard-*"))))
    assert np.frombuffer(shard_bytes, id_type).tolist() == [
        token for token_ids in ids for token in token_ids
    ]
    assert [store.get(row.doc_id, row.copy).tolist() for row in stored_rows] == ids
    assert store.get(0, 200) is None and all(
        store.get(n) is None for n in range(3000, 3300)
    )

    windows = [
        store.span(start, 2048) for start in range(0, store.shard_starts[-1], 2048)
    ]
    assert {len(window) for window in windows[:-1]} == {2048}
    assert (
        np.concatenate(windows).tobytes()
        == store.span(0, 2**62).tobytes()
        == shard_bytes
    )
    assert [store.span(row.start, row.n_tokens).tolist() for row in stored_rows] == ids
    assert store.damaged_files(spark).isEmpty()


def test_reports_files_that_differ_from_manifest(spark, tmp_path):
    docs_df = documents(spark, [(n, paragraph(n, 1)) for n in range(80)])
    store_dir = tmp_path / "store"
    write_token_store(
        docs_df, str(store_dir), get_tokenizer_path(), end_id=1, index_keys=50
    )
    # Simulate corruption with a deleted file, a truncated file and bit flips.
    (store_dir / "shard-000000.bin").unlink()
    os.truncate(store_dir / "shard-000001.bin", 10)
    bit_flipped_files = ["shard-000002.bin", "index-000001.bin"]
    for name in bit_flipped_files:
        *leading_bytes, last_byte = (store_dir / name).read_bytes()
        (store_dir / name).write_bytes(bytes([*leading_bytes, last_byte ^ 1]))
    expected = [("shard-000000.bin", "missing"), ("shard-000001.bin", "size")]
    expected += [(name, "content") for name in bit_flipped_files]
    assert_rows_equal(
        TokenStore.load(spark, str(store_dir)).damaged_files(spark), expected
    )


def test_fetch_skips_missing_keys_and_preserves_duplicates(spark, tmp_path):
    docs_df = documents(spark, [(n, paragraph(n, 1)) for n in range(0, 100, 2)])
    store = write_token_store(
        docs_df, str(tmp_path / "store"), get_tokenizer_path(), end_id=1
    )
    keys_df = documents(spark, [(n, None) for n in (4, 4, 5, 6, 98, 1000, None)])
    expected = [(n, store.get(n).astype("<u4").tobytes()) for n in (4, 4, 6, 98)]
    assert_rows_equal(store.fetch(keys_df).select("doc_id", "ids"), expected)


def test_empty_table_produces_empty_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        TokenStore.load(spark, store_dir)
    store = write_token_store(
        documents(spark, []), store_dir, get_tokenizer_path(), end_id=1
    )
    assert store.read(spark).isEmpty() and store.get(1) is None
    assert store.fetch(documents(spark, [(1, None)])).isEmpty()
    assert len(store.span(0, 5)) == 0 and store.damaged_files(spark).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        store.span(-1, 5)
