"""Edit-distance join that finds the closest edition text for each OCR line, even if duplicated.

Collation ignores grams with a high document frequency, so it misses heavily duplicated texts
entirely. This join is exact and needs no frequency cutoff:

* A line with a budget of ``k`` edits is split into ``k + 1`` *segments*. At least one must match
  exactly, and the adjacent text must be similar. Only passages with such a match are candidates.
* Editions are split into overlapping passages by content-defined chunking, and the passages are
  deduplicated. Duplicates, near duplicates and anthologies therefore add little to the join.
* Lines and passages that share a segment are compared in tiles of bounded size. Line-passage pairs
  are never materialized as rows: a tile emits one result per line, with its closest passages.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import batched, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.alignment import GAP, escape_hyphens
from linemine.functions.closest import Passages, cut_passages
from linemine.functions.edits import align_whole
from linemine.functions.rowwise import make_row_udf
from linemine.functions.text import flatten_newlines, strip
from linemine.operators.bundles import by_bucket
from linemine.operators.clues import line_keys, passages_with_clues
from linemine.operators.documents import split_text_lines
from linemine.operators.joins import lookup, many_to_many_join, salted_join
from linemine.session import (
    repartition_fixed,
    get_input_bytes,
    get_parallelism,
    repartition_if_small,
)

# Characters a passage extends beyond its core. Longer lines use 4, 16, ... times this overlap.
DEFAULT_REACH = 96

# Passages are hashed once per segment length in use, so lengths are restricted to this set.
_WIDTHS = (1, 2, 3, 5, 7, 10, 14, 20)
_TILE_SIDE = 2048
_INDEX_THRESHOLD = 8
_MAX_LISTED = 8
_POSTING_BYTES_PER_SLICE = 8 << 20
_PASSAGE_BATCH_SIZE = 4096
_MATCH_SCHEMA = (
    "array<struct<line:int,passage:int,edits:int,breaks_word:boolean,begin:int,label:string,"
    "following:string,tie:binary,roster:binary,seats:binary,members:array<int>>>"
)


@dataclass(frozen=True)
class LineSearch:
    """Minimum line length and edit tolerance for the line search."""

    min_length: int = 20
    """Minimum number of characters in a stripped line."""
    per_edit: int = 20
    """Characters per allowed edit. A line's edit budget is ``ceil(length / per_edit)``."""

    def __post_init__(self) -> None:
        if min(self.min_length, self.per_edit) < 2:
            raise ValueError(
                "a line needs at least 2 characters, and as many for each edit"
            )

    @property
    def usual_length(self) -> int:
        """Maximum line length supported by passages split with ``DEFAULT_REACH``."""
        return DEFAULT_REACH * self.per_edit // (self.per_edit + 1)


def _split_into_passages(editions: DataFrame, reach: int) -> DataFrame:
    """Split each edition ``src`` into passages, each with a ``passage`` hash and an ``offset``."""
    texts = repartition_if_small(
        editions.select("src", flatten_newlines("text").alias("text"))
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (row_idx, *passage)
                for row_idx, text in enumerate(batch["text"])
                for passage in cut_passages(text.as_py() or "", reach)
            )
            for chunk in batched(
                rows, 1 + _PASSAGE_BATCH_SIZE * DEFAULT_REACH // reach
            ):
                row_indices, *columns = zip(*chunk)
                yield pa.record_batch(
                    [batch["src"].take(list(row_indices)), *columns], schema.names
                )

    schema = texts.selectExpr(
        "src", "0L AS offset", "0L AS core", "0L AS size", "text"
    ).schema
    passage_hash = F.expr("unhex(md5(concat_ws(' ', core, size, text)))")
    extra_cols = {
        "passage": passage_hash,
        "first": F.struct("src", "offset"),
        "reach": F.lit(reach),
    }
    return texts.mapInArrow(split_batches, schema).withColumns(extra_cols)


def deduplicate_passages(editions: DataFrame, reach: int) -> DataFrame:
    """Return distinct passages of editions (``src``, ``text``) with their ``first`` occurrence."""
    grouped = repartition_fixed(
        _split_into_passages(editions, reach), "passage"
    ).groupBy("passage", "core", "size", "text")
    return grouped.agg(F.min("first").alias("first")).withColumn("reach", F.lit(reach))


def _with_edit_budget(needles: DataFrame, per_edit: int) -> DataFrame:
    """Deduplicate needles and add ``allowed`` edits, segment ``width`` and passage ``reach``."""
    max_width = "length(needle) div (allowed + 1)"
    reaches = ", ".join(str(DEFAULT_REACH * 4**tier) for tier in range(13))
    return (
        needles.select("needle")
        .distinct()
        .selectExpr("needle", f"int(ceil(length(needle) / {per_edit})) AS allowed")
        .selectExpr(
            "*",
            f"array_max(filter(array{_WIDTHS}, width -> width <= {max_width})) AS width",
            f"array_min(filter(array({reaches}), n -> n >= length(needle) + allowed)) AS reach",
        )
    )


def segment_tiles(needles: DataFrame, passages: DataFrame) -> DataFrame:
    """Assign each ``line`` and passage (``held``) to its keys' tiles, one row per assignment."""
    needles = storage.materialize(needles, "needles")
    segments = storage.materialize(line_keys(needles), "segments")
    segments = segments.selectExpr("key", "reach", "struct(needle, allowed) AS line")
    postings = passages_with_clues(needles, passages).withColumn(
        "key", F.explode("keys")
    )
    num_slices = F.ceil(F.sum("reach") / (_TILE_SIDE * DEFAULT_REACH))
    grid_rows = segments.groupBy("key").agg(num_slices.alias("rows"))
    grid_cols = postings.groupBy("key").agg(num_slices.alias("columns"))
    candidates = postings.selectExpr(
        "key", "struct(first.src, first.offset, passage, text) AS held"
    )
    combined = segments.drop("reach").unionByName(candidates, allowMissingColumns=True)
    tiles_expr = """if(held IS NULL,
        transform(sequence(0, columns - 1), n -> (pmod(hash(line), rows) AS row, n AS column)),
        transform(sequence(0, rows - 1), n -> (n AS row, pmod(hash(held), columns) AS column)))"""
    # Almost all keys fit in one tile, so the few hot keys can be broadcast to avoid a shuffle.
    hot_keys = (
        grid_rows.join(grid_cols, "key", "full")
        .fillna(0)
        .filter("rows > 1 OR columns > 1")
    )
    with_grid = lookup(combined, hot_keys, "key").fillna(1, ["rows", "columns"])
    with_grid = with_grid.filter("rows > 0 AND columns > 0")
    return with_grid.selectExpr("key", f"inline({tiles_expr})", "line", "held")


def _search_tile(
    needles: list, edit_budgets: list, sources: list, names: list, texts: list
) -> list:
    """Return the best match for each matching line, encoding each set of passages only once.

    A ``tie`` (a set of equally close passages) is encoded as a bitmask, ``seats``, over a passage
    list, ``roster``, whose entries are in ``members``. A small tie is its own roster. Large ties,
    such as those of a common phrase, share one roster of all passages in the tile.
    """
    passages = Passages(
        texts, indexed=min(len(needles), len(texts)) >= _INDEX_THRESHOLD
    )
    full_mask = (1 << len(texts)) - 1
    seen_ties = set()
    seen_rosters = set()
    matches = []

    @cache
    def hash_passages(mask: int) -> bytes:
        return hashlib.sha1(b"".join(names[i] for i in passages.numbers(mask))).digest()

    def encode_tie(tie_mask: int) -> tuple:
        roster_mask = tie_mask if tie_mask.bit_count() <= _MAX_LISTED else full_mask
        size = roster_mask.bit_count()
        members = None if roster_mask in seen_rosters else passages.numbers(roster_mask)
        relative_mask = tie_mask if roster_mask == full_mask else (1 << size) - 1
        seen_ties.add(tie_mask)
        seen_rosters.add(roster_mask)
        return (
            hash_passages(roster_mask),
            relative_mask.to_bytes(size // 8 + 1, "little"),
            members,
        )

    for line_idx, query in enumerate(zip(needles, edit_budgets)):
        if result := passages.closest(*query, sources):
            passage_idx, (edits, breaks_word, begin, end), best_mask = result
            tie_fields = hash_passages(best_mask), *(
                (None,) * 3 if best_mask in seen_ties else encode_tie(best_mask)
            )
            label = texts[passage_idx][begin + 1 : end + 1]
            following = texts[passage_idx][end + 1]
            match_fields = edits, breaks_word, begin, label, following
            matches.append((line_idx, passage_idx, *match_fields, *tie_fields))
    return matches


def _find_tile_matches(needles: DataFrame, passages: DataFrame) -> DataFrame:
    """Find the ``best`` match and equally close passages (``tie``) per ``needle`` and tile."""
    tile_key = "key", "row", "column"
    tiles = repartition_fixed(segment_tiles(needles, passages), *tile_key).groupBy(
        *tile_key
    )
    agg_exprs = "collect_set(line) AS lines", "sort_array(collect_set(held)) AS held"
    tiles = tiles.agg(*map(F.expr, agg_exprs)).filter(
        "size(lines) > 0 AND size(held) > 0"
    )
    udf_args = "lines.needle", "lines.allowed", "held.src", "held.passage", "held.text"
    best_expr = """struct(found.edits, held[found.passage].src AS src, found.breaks_word,
        int(held[found.passage].offset + found.begin) AS src_begin, found.label, found.following)"""
    match_expr = f"""struct(lines[found.line].needle AS needle, {best_expr} AS best, found.tie,
        found.roster, found.seats, transform(found.members, n -> held[n].passage) AS members)"""
    results = tiles.withColumn(
        "answers", make_row_udf(_search_tile, _MATCH_SCHEMA)(*udf_args)
    )
    return results.selectExpr(f"inline(transform(answers, found -> {match_expr}))")


def _count_bucket_editions(table: pa.Table) -> pa.Table:
    """Count a bucket's distinct editions that contain a tied passage, per tie group (``kind``)."""
    is_posting = table["kind"].is_null().to_numpy()
    postings = table.filter(is_posting)
    queries = table.filter(~is_posting)
    src_ids = (
        postings["src"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    bit_positions, rows_by_roster, ties_by_group = (
        postings["seat"].to_numpy(),
        defaultdict(list),
        defaultdict(set),
    )
    for row_idx, roster in enumerate(postings["roster"].to_pylist()):
        rows_by_roster[roster].append(row_idx)
    rows_by_roster = {
        roster: np.array(indices) for roster, indices in rows_by_roster.items()
    }
    for group, *tie in zip(
        *(queries[name].to_pylist() for name in ("kind", "roster", "seats"))
    ):
        ties_by_group[group].add(tuple(tie))

    def get_edition_ids(roster: bytes, bitmask: bytes) -> np.ndarray:
        is_tied = np.unpackbits(
            np.frombuffer(bitmask, np.uint8), bitorder="little"
        ).view(bool)
        indices = rows_by_roster[roster]
        return src_ids[indices][
            is_tied[bit_positions[indices]] & (src_ids[indices] >= 0)
        ]

    counts = [
        len(np.unique(np.concatenate([*starmap(get_edition_ids, ties)])))
        for ties in ties_by_group.values()
    ]
    return pa.table(
        {
            "kind": pa.array(list(ties_by_group), pa.binary()),
            "editions": np.int64(counts),
        }
    )


def _count_matching_editions(
    matches: DataFrame, editions: DataFrame, reaches: Sequence[int]
) -> DataFrame:
    """For each ``needle``, count the ``editions`` that contain one of its closest passages.

    OCR variants of a line share their closest passages, so each such set is counted only once.
    Editions are hash-partitioned and counted per partition, so line-edition pairs are never
    materialized as rows.
    """
    candidates = matches.groupBy("needle").agg(
        F.expr("collect_set(struct(best.edits, tie)) offers")
    )
    ties_expr = "sort_array(filter(offers, offer -> offer.edits = least).tie) AS ties"
    best_ties = candidates.withColumn("least", F.array_min("offers.edits")).selectExpr(
        "needle", ties_expr
    )
    best_ties = storage.materialize(
        best_ties.withColumn("kind", F.sha1(F.to_json("ties"))), "ties"
    )
    tie_groups = (
        best_ties.select("kind", "ties")
        .distinct()
        .selectExpr("kind", "explode(ties) AS tie")
    )
    encoded = matches.filter("roster IS NOT NULL")
    tie_encodings = encoded.groupBy("tie").agg(
        F.expr("min(struct(roster, seats)) AS spelling")
    )
    queries = salted_join(tie_groups, tie_encodings, "tie").select("kind", "spelling.*")
    queries = storage.materialize(queries, "asked")
    rosters = encoded.filter("members IS NOT NULL")
    roster_passages = rosters.selectExpr(
        "roster", "posexplode(members) AS (seat, passage)"
    )
    edition_passages = (
        _split_into_passages(editions, reach).select("passage", "src")
        for reach in reaches
    )
    join_inputs = (reduce(DataFrame.union, edition_passages), roster_passages)
    postings = many_to_many_join(
        *(storage.materialize(df.distinct(), "held") for df in join_inputs), "passage"
    )
    postings = storage.materialize(postings.drop("passage"), "holders")
    num_slices = (
        get_parallelism(postings.sparkSession)
        + get_input_bytes(postings) // _POSTING_BYTES_PER_SLICE
    )
    postings = postings.selectExpr("*", f"pmod(hash(src), {num_slices}) AS slice")
    roster_slices = postings.groupBy("roster").agg(
        F.collect_set("slice").alias("slice")
    )
    queries = salted_join(queries, roster_slices, "roster").withColumn(
        "slice", F.explode("slice")
    )
    combined = postings.unionByName(queries, allowMissingColumns=True)
    counts = by_bucket(
        combined,
        ["slice"],
        4 * num_slices,
        _count_bucket_editions,
        "kind binary, editions bigint",
    )
    counts = counts.groupBy("kind").agg(F.sum("editions").alias("editions"))
    return salted_join(best_ties.select("needle", "kind"), counts, "kind").drop("kind")


def _get_query_lines(docs: DataFrame, key: str, config: LineSearch) -> DataFrame:
    lines = split_text_lines(docs.select(key, "text"), key).withColumn(
        "needle", strip("text")
    )
    return lines.filter(F.length("needle") >= config.min_length)


@storage.stored("closest")
def closest_labels(
    docs: DataFrame, editions: DataFrame, config: LineSearch = LineSearch()
) -> DataFrame:
    """Find the closest edition substring for each OCR line (``id``, ``begin``, ``text``).

    Lines with no match within their edit budget are dropped. ``edits`` is the Levenshtein distance
    between the stripped line and the ``label``, in which newlines are replaced by spaces. Nothing
    else is normalized. ``editions`` counts the editions with an equally close match, and ``src`` is
    the first of them by id. The label starts at ``src_begin`` in that edition, on word boundaries
    where possible. ``following`` is the next character, or a space at the end of the text.
    """
    editions = editions.selectExpr("id AS src", "text")
    lines = storage.materialize(_get_query_lines(docs, "id", config), "lines")
    needles = _with_edit_budget(lines, config.per_edit)
    reaches = [reach for (reach,) in needles.select("reach").distinct().collect()] or [
        DEFAULT_REACH
    ]
    # Overlapping passages compress well in document order. They are deduplicated later.
    passages = reduce(
        DataFrame.union, (_split_into_passages(editions, reach) for reach in reaches)
    )
    matches = _find_tile_matches(
        needles, storage.materialize(passages.drop("src", "offset"), "passages")
    )
    matches = storage.materialize(matches, "answers")
    counts = _count_matching_editions(matches, editions, reaches)
    best_matches = matches.groupBy("needle").agg(F.min("best").alias("best"))
    joined = salted_join(
        lines, best_matches.join(counts.hint("merge"), "needle"), "needle"
    )
    return joined.filter("best IS NOT NULL").selectExpr(
        *("id", "begin", "text", "best.edits", "editions"),
        *("best.src", "best.src_begin", "best.label", "best.following"),
    )


@storage.stored("line-spans")
def line_passages(
    pages: DataFrame,
    editions: DataFrame,
    config: LineSearch,
    passages: DataFrame | None = None,
) -> DataFrame:
    """Group line matches with similar offsets into spans between numbered pages and editions.

    The output uses the passage schema, so collation can align the lines between and around the
    matches that are too short or noisy to match on their own. Long lines are searched in parts.
    Pass the result of ``deduplicate_numbered_passages`` as ``passages`` to reuse it across calls.
    """
    start, end = (
        f"int(length(needle) * {part} div parts)" for part in ("part", "(part + 1)")
    )
    lines = storage.materialize(
        _get_query_lines(pages, "doc", config)
        .withColumn("parts", F.ceil(F.length("needle") / config.usual_length))
        .selectExpr(
            "*",
            "instr(text, needle) - 1 indent",
            "explode(sequence(0, parts - 1)) part",
        )
        .selectExpr(
            "doc",
            f"begin + indent + {start} AS begin",
            f"substr(needle, {start} + 1, {end} - {start}) AS needle",
        ),
        "lines",
    )
    passages = passages or storage.materialize(
        deduplicate_numbered_passages(editions), "passages"
    )
    matches = _find_tile_matches(_with_edit_budget(lines, config.per_edit), passages)
    best_matches = matches.groupBy("needle").agg(F.min("best").alias("best"))
    matched_lines = salted_join(lines, best_matches, "needle").filter(
        "best IS NOT NULL"
    )
    offset_bin = "begin div 2048"
    diagonal_bin = "floor((best.src_begin - begin) / 256)"
    grouped = matched_lines.groupBy(
        *map(F.expr, ("best.src.doc src_doc", "doc dst_doc", offset_bin, diagonal_bin))
    )
    bounds = {
        "src_begin": "min(best.src_begin)",
        "src_end": "max(best.src_begin + length(best.label))",
        "dst_begin": "min(begin)",
        "dst_end": "max(begin + length(needle))",
    }
    spans = grouped.agg(*(F.expr(expr).alias(name) for name, expr in bounds.items()))
    return spans.select("src_doc", "dst_doc", *bounds)


def deduplicate_numbered_passages(editions: DataFrame) -> DataFrame:
    """Apply ``deduplicate_passages`` to numbered editions, for use in any ``line_passages`` call."""
    return deduplicate_passages(
        editions.selectExpr("struct(id, doc) src", "text"), DEFAULT_REACH
    )


def _witness(line: str, label: str, following: str) -> tuple[int, str, str]:
    leading = line[: len(line) - len(line.lstrip())]
    trailing = line[len(line.rstrip()) :]
    space = following if trailing and following.isspace() else ""
    alignment = align_whole(label, line.strip())
    aligned_label = GAP * len(leading) + alignment.alg + space.ljust(len(trailing), GAP)
    return (
        alignment.matches + len(space),
        aligned_label,
        leading + alignment.alg2 + trailing,
    )


def labels_to_witnesses(labels: DataFrame) -> DataFrame:
    """Align ``closest_labels`` output with the unstripped lines, in the ``align_lines`` schema."""
    aligned = make_row_udf(_witness, "matches int, alg string, alg2 string")(
        escape_hyphens("text"), escape_hyphens("label"), "following"
    )
    return labels.withColumn("aligned", aligned).select(
        "id", "begin", "src", "aligned.*"
    )
