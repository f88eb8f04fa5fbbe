"""Character grams, and the join that finds where editions and OCR documents share them.

A gram is a run of letters and numbers, lower-cased. Everything else is skipped, so that grams
match across the spacing, punctuation and vowel signs in which editions differ from pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.chaining import TILE_CELLS
from linemine.functions.offsets import find_char_offsets
from linemine.functions.text import fold_case
from linemine.operators.bundles import bucket_count, bundled_pair_counts
from linemine.operators.near_lines import LineSearch
from linemine.operators.postings import paired_postings
from linemine.schemas import EDITION_SIDE, OCR_SIDE
from linemine.session import repartition_fixed

_ALNUM_PATTERN = r"[\p{L}\p{N}]"
_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}\p{M}]"
_CHUNK_SIZE = 64

# A chunk counts as repetitive if one of its stretches of this many letters comes again.
_PROBE = 8


@dataclass(frozen=True)
class Collation:
    """Settings of the search for shared text."""

    gram_length: int = 7
    min_shared: int = 5
    """Distinct grams that a pair of documents, or a passage, must share."""
    max_docs: int = 100
    """A gram found in more documents is a stock phrase and says nothing about who copies whom."""
    link: int = 100
    """Matches this close in both texts belong to the same passage."""
    min_match: float = 0.4
    """Share of a line's characters that a witness must match."""
    floating: bool = True
    """Whether grams may start anywhere in a word, or only at its start."""
    whole_lines: LineSearch | None = None
    """Which lines are also sought whole, with few edits, however often their text was copied."""


def assign_doc_numbers(corpus: DataFrame, *carried: Column) -> DataFrame:
    """The texts of a tagged corpus with a number ``doc``, unique even if each side is done apart.

    There is a gram for every letter, so grams carry this number rather than a path. Storing the
    result fixes the numbers, and spares later steps the parsing of the source.
    """
    doc = F.expr("2 * monotonically_increasing_id() + ref AS doc")
    texts = corpus.filter("text != ''").select("ref", "id", "text", doc, *carried)
    return storage.materialize(texts, "texts")


def restore_doc_ids(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the numbers ``src_doc`` and ``dst_doc`` by the ids ``src`` and ``id``.

    The join on editions comes last, where adaptive execution is free to split a much-copied one.
    """
    for doc, name in (("dst_doc", "id"), ("src_doc", "src")):
        pairs = pairs.join(texts.select("doc", "id").toDF(doc, name).hint("merge"), doc)
    return pairs.selectExpr("src", "id", "* EXCEPT (src, id, src_doc, dst_doc)")


def _extract_chunks(text: Column | str, longest_gram: int, size: int) -> Column:
    own = f".{{1,{size}}}"
    following = f"(?:{_NON_ALNUM_PATTERN}*+{_ALNUM_PATTERN}){{0,{longest_gram - 1}}}"
    # The look-ahead captures more than is consumed. A chunk without letters needs no more.
    pattern = f"(?s)(?=({_NON_ALNUM_PATTERN}{{{size}}}|{own}{following})){own}"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def split_into_chunks(
    texts: DataFrame, longest_gram: int, size: int = _CHUNK_SIZE
) -> DataFrame:
    """Cut ``text`` into numbered chunks, each followed by enough text to end its last gram."""
    chunks = F.posexplode(_extract_chunks("text", longest_gram, size)).alias(
        "chunk", "piece"
    )
    return texts.select("*", chunks).drop("text")


def _repartition_chunks(chunks: DataFrame, key: str) -> DataFrame:
    """Spread a text over tasks in numbered parts, each as long as the side of a tile."""
    return repartition_fixed(
        chunks.selectExpr("*", f"int(chunk div {TILE_CELLS}) AS part"), key, "part"
    )


def explode_chunk_grams(
    chunks: DataFrame,
    lengths: Sequence[int],
    size: int = _CHUNK_SIZE,
    merge_repeats: bool = True,
) -> DataFrame:
    """One row per ``gram`` of each length ``n``, at offset ``pos`` in the text.

    A row stands for ``repeats`` occurrences, the last of which spans ``last`` to ``end``. That is
    just itself, except in a repetitive chunk, where a gram's first row stands for all and the
    others for none. Dropping those keeps a page of one repeated word from flooding a join.
    """
    others = [name for name in chunks.columns if name not in ("chunk", "piece")]
    recurs = f"contains(substr(kept, at + 1), substr(kept, at, {_PROBE}))"
    probes = f"sequence(1, greatest(length(kept) - {_PROBE}, 1), {_PROBE})"
    per_length = ", ".join(f"{n}, left(kept, own + {n - 1})" for n in lengths)
    indexes = "if(length(letters) >= n, sequence(0, length(letters) - n), null)"
    repeats = """CASE WHEN NOT repetitive THEN 1L WHEN instr(letters, gram) <= index THEN 0
        ELSE regexp_count(letters, '(?=' || gram || ')') END"""
    last = "if(repetitive, length(letters) - n + 1 - instr(reverse(letters), reverse(gram)), index)"
    return (
        chunks.withColumn("masked", F.regexp_replace("piece", _NON_ALNUM_PATTERN, " "))
        .withColumn("kept", fold_case(F.expr("replace(masked, ' ')")))
        .selectExpr(
            *others,
            "kept",
            f"chunk * {size} AS base",
            f"length(replace(left(masked, {size}), ' ')) AS own",
            f"{merge_repeats} AND exists({probes}, at -> {recurs}) AS repetitive",
            find_char_offsets("masked", "_char != ' '") + " AS offsets",
        )
        .selectExpr("*", f"stack({len(lengths)}, {per_length}) AS (n, letters)")
        .selectExpr("*", f"explode({indexes}) AS index")
        .selectExpr("*", "substr(letters, index + 1, n) AS gram")
        .selectExpr(
            *others,
            "n",
            "gram",
            "base + offsets[index] AS pos",
            f"{repeats} AS repeats",
            f"base + offsets[{last}] AS last",
            f"base + offsets[{last} + n - 1] + 1 AS end",
        )
    )


def extract_partitioned_grams(
    texts: DataFrame, key: str, lengths: Sequence[int]
) -> DataFrame:
    """``chunk_grams`` with ``ref``, ``key`` and the ``part`` of the text that they start in."""
    chunks = split_into_chunks(texts.select("ref", key, "text"), max(lengths))
    return explode_chunk_grams(_repartition_chunks(chunks, key), lengths)


def _extract_word_start_grams(
    texts: DataFrame, key: str, n: int, size: int = _CHUNK_SIZE
) -> DataFrame:
    """The rows of ``chunk_grams``, unmerged, that no letter or number precedes, marks aside."""
    text = F.regexp_replace("text", rf"(?:\G|(?<!{_WORD_CHAR_PATTERN}))\p{{M}}", " ")
    preceding = F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f"(?s)(.).{{0,{size - 1}}}")
    )
    both = F.arrays_zip(
        _extract_chunks(text, n, size).alias("piece"), preceding.alias("before")
    )
    chunks = texts.select("*", F.posexplode(both).alias("chunk", "both")).selectExpr(
        "* EXCEPT (text, both)", "both.piece", "both.before || both.piece AS shifted"
    )
    grams = explode_chunk_grams(
        _repartition_chunks(chunks, key), [n], size, merge_repeats=False
    )
    return grams.filter(
        ~F.expr(f"substr(shifted, pos % {size} + 1, 1)").rlike(_WORD_CHAR_PATTERN)
    )


def _extract_cell_grams(texts: DataFrame, settings: Collation) -> DataFrame:
    """A row for each gram of each chunk of ``link + 1`` characters, within which repeats chain."""
    texts = texts.drop("id")
    n = settings.gram_length
    size = settings.link + 1
    if settings.floating:
        chunks = _repartition_chunks(split_into_chunks(texts, n, size), "doc")
        return explode_chunk_grams(chunks, [n], size).filter("repeats > 0")
    cell = *texts.drop("text").columns, "part", "gram", F.expr(f"pos div {size}")
    merged = (
        "min(pos) AS pos",
        "max(pos) AS last",
        "max(end) AS end",
        "count(*) AS repeats",
    )
    return (
        _extract_word_start_grams(texts, "doc", n, size)
        .groupBy(*cell)
        .agg(*map(F.expr, merged))
    )


def shingles(
    corpus: DataFrame, n: int = Collation.gram_length, floating: bool = True
) -> DataFrame:
    """Every occurrence of a gram in a tagged corpus: anywhere in a word, or only at its start."""
    texts = corpus.select("ref", "id", "text")
    grams = (
        extract_partitioned_grams(texts, "id", [n])
        if floating
        else _extract_word_start_grams(texts, "id", n)
    )
    return grams.select("ref", "id", "pos", "gram")


def _with_matching_postings(
    postings: DataFrame, gather: Column, max_docs: int
) -> DataFrame:
    """The postings of rare grams, each with an array of ``partners`` among that gram's postings.

    Editions are the partners of OCR documents.
    One shuffle both counts a gram's documents and joins them. The rank filter runs before that
    shuffle too, so a task sends on only as much of a stock phrase as proves it to be one, and no
    array holds more than ``max_docs + 1`` documents.
    """
    by_gram = Window.partitionBy("gram")
    by_doc = by_gram.orderBy("ref", "doc")
    by_side = by_gram.orderBy("ref")
    whole = by_side.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = EDITION_SIDE - OCR_SIDE
    partners = gather.over(by_side.rangeBetween(step, step))
    return (
        postings.withColumn("rank", F.dense_rank().over(by_doc))
        .filter(f"rank <= {max_docs + 1}")
        .select(
            "*", F.max("rank").over(whole).alias("docs"), partners.alias("partners")
        )
        .filter(f"ref = {OCR_SIDE} AND docs <= {max_docs} AND size(partners) > 0")
    )


def count_shared_grams(
    texts: DataFrame, lengths: Sequence[int], max_docs: int
) -> DataFrame:
    """Per length ``n``, ``src_doc`` and ``dst_doc``, the distinct rare grams ``shared``."""
    buckets = len(lengths) * bucket_count(texts)
    return bundled_pair_counts(
        extract_partitioned_grams(texts, "doc", lengths), max_docs, buckets
    )


def _count_shared_by_pair(grams: DataFrame, max_docs: int) -> DataFrame:
    postings = grams.select("ref", "doc", "part", "gram").distinct().drop("part")
    matched = _with_matching_postings(postings, F.collect_set("doc"), max_docs)
    once = matched.select("gram", "doc", "partners").distinct()
    pairs = once.selectExpr(
        "length(gram) AS n", "explode(partners) AS src_doc", "doc AS dst_doc"
    )
    return pairs.groupBy("n", "src_doc", "dst_doc").agg(F.count("*").alias("shared"))


def find_candidate_pairs(
    corpus: DataFrame, settings: Collation = Collation()
) -> DataFrame:
    """The editions (``src``) and OCR documents (``id``) that share enough distinct grams."""
    texts = assign_doc_numbers(corpus)
    counts = _count_shared_by_pair(
        _extract_cell_grams(texts, settings), settings.max_docs
    )
    return restore_doc_ids(
        counts.filter(f"shared >= {settings.min_shared}").drop("n"), texts
    )


def sweep_parameters(
    corpus: DataFrame,
    lengths: Sequence[int] = (5, 7, 10),
    thresholds: Sequence[int] = (3, 5, 10),
    max_docs: int = Collation.max_docs,
) -> DataFrame:
    """For each gram length ``n`` and threshold ``m``, how many pairs and documents qualify."""
    counts = count_shared_grams(assign_doc_numbers(corpus), lengths, max_docs)
    threshold = F.explode(F.lit(list(thresholds))).alias("m")
    totals = (
        counts.select("*", threshold)
        .filter("shared >= m")
        .groupBy("n", "m")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("dst_doc").alias("docs"),
            F.count_distinct("src_doc").alias("witnesses"),
        )
    )
    grid = (
        corpus.sparkSession.tvf.explode(F.lit(list(lengths)))
        .toDF("n")
        .select("n", threshold)
    )
    return grid.join(totals, ["n", "m"], "left").fillna(0)


@dataclass(frozen=True)
class GramIndex:
    """Numbered ``texts``, and their ``postings``: a gram's ``places`` in one ``tile`` of a ``doc``.

    A place is four numbers in a row: its first occurrence's offset, the distance from there to its
    last, that one's length, and how many there are. The last three hardly vary, so they compress.
    Those in the last chunk of a tile are also listed for the next tile. ``uses`` is cheaper to
    compute: just ``gram``, ``ref`` and ``doc``, at least once each. ``passages`` are the editions'
    ``numbered_classes``, if they were stored. A gram may have several postings in one tile.
    """

    texts: DataFrame
    postings: DataFrame
    uses: DataFrame
    passages: DataFrame | None = None

    @classmethod
    def of(
        cls, corpus: DataFrame, settings: Collation, fields: Sequence[str] = ()
    ) -> "GramIndex":
        """Index a tagged corpus. The postings carry the named columns in a struct ``fields``."""
        texts = assign_doc_numbers(
            corpus, *[F.struct(*fields).alias("fields")] * bool(fields)
        )
        tiles = (
            f"sequence(part, int((pos div {settings.link + 1} + 1) div {TILE_CELLS}))"
        )
        keys = "gram", *texts.drop("id", "text").columns
        place = F.expr("array(pos, last - pos, end - last, repeats)").cast("array<int>")
        grams = _extract_cell_grams(texts, settings)
        postings = grams.select(
            *keys, F.expr(f"explode({tiles}) AS tile"), place.alias("places")
        )
        return cls(texts, postings, grams.select("gram", "ref", "doc"))

    @classmethod
    def stored(
        cls, texts: DataFrame, postings: DataFrame, passages: DataFrame | None = None
    ) -> "GramIndex":
        """An index whose tables were written and read back."""
        return cls(texts, postings, postings.select("gram", "ref", "doc"), passages)

    def with_editions(self, editions: "GramIndex") -> "GramIndex":
        """Add to an index of OCR documents one of editions, made with the same settings."""

        def both(pages: DataFrame, others: DataFrame) -> DataFrame:
            # With constant sides, a step that wants one of them doesn't read the other.
            others = others.withColumn("ref", F.lit(EDITION_SIDE))
            return pages.withColumn("ref", F.lit(OCR_SIDE)).unionByName(others)

        ours, theirs = (
            (index.texts, index.postings, index.uses) for index in (self, editions)
        )
        return GramIndex(*map(both, ours, theirs), editions.passages)

    def matches(self, max_docs: int, pair_filter: str | None = None) -> DataFrame:
        """For each rare gram and pair of tiles, its ``src_places`` and ``dst_places``.

        Places are not paired here, so a gram that two long texts keep repeating makes a row for
        each pair of tiles, not for each match. Editions are matched with OCR documents, unless
        ``pair_filter`` gives an SQL condition on the fields, with the suffix 2 on the ``dst`` side.
        """
        pairs = paired_postings(
            self.postings, self.texts, max_docs, pair_filter is not None
        )
        if pair_filter is not None:
            names = (
                self.texts.select("fields.*").columns
                if "src_fields" in pairs.columns
                else []
            )
            sides = product(names, (("src_fields", ""), ("dst_fields", "2")))
            named = [pairs[side][name].alias(name + end) for name, (side, end) in sides]
            offered = pairs.select(F.struct("*").alias("_pair"), *named)
            pairs = offered.filter(pair_filter).select("_pair.*")
        return pairs.drop("src_fields", "dst_fields")
