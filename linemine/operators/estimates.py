"""Estimates for planning a collation. Each scans every text but shuffles only summaries."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.segments import counted_out
from linemine.operators.bundles import (
    bucket_count,
    bundled_join,
    by_bucket,
    counted_uses,
)
from linemine.operators.grams import (
    Collation,
    explode_chunk_grams,
    extract_partitioned_grams,
    split_into_chunks,
)
from linemine.operators.holders import iter_posting_limits, join_ranked_postings
from linemine.operators.joins import lookup, measured, salted_join
from linemine.operators.overlap_scan import find_best_editions
from linemine.schemas import EDITION_SIDE, OCR_SIDE
from linemine.session import get_parallelism
from linemine.sources.stores import tasks_can_open

_BUCKET_BITS = 16


def _with_doc_hash(corpus: DataFrame) -> DataFrame:
    """Add a hash key ``doc`` to the corpus. Rare collisions are acceptable for an estimate."""
    return corpus.select("ref", "id", F.xxhash64("ref", "id").alias("doc"), "text")


def estimate_frequent_grams(
    corpus: DataFrame,
    share: float = 0.025,
    error: float = 0.004,
    n: int = Collation.gram_length,
) -> DataFrame:
    """Find grams that occur in at least roughly ``share`` of all documents, with their ``docs`` count.

    Each shard counts its own documents' grams and emits only those above its portion of ``error``,
    a fraction of all documents. Counts are therefore underestimated by at most that error.
    """
    num_docs = corpus.count()
    num_shards = get_parallelism(corpus.sparkSession)
    texts = _with_doc_hash(corpus).selectExpr(
        "doc", "text", f"int(pmod(doc, {num_shards})) AS shard"
    )
    grams = explode_chunk_grams(
        split_into_chunks(texts.repartitionById(num_shards, "shard"), n), [n]
    )
    return (
        grams.groupBy("shard", "gram")
        .agg(F.count_distinct("doc").alias("docs"))
        .filter(F.col("docs") > error * num_docs / num_shards)
        .groupBy("gram")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= share * num_docs)
    )


def estimate_seed_join_size(
    corpus: DataFrame,
    lengths: Sequence[int] = (5, 7, 10),
    max_docs: int = Collation.max_docs,
    sample_rate: float = 1 / 12,
    min_sample_size: int = 250_000,
) -> DataFrame:
    """Estimate the number of distinct ``grams`` and of ``seeds`` for each gram length ``n``.

    Grams are hashed into a fixed number of buckets, and exact counts for a sample of buckets are
    extrapolated to the rest. The sample covers ``sample_rate`` of the buckets, or enough to hold
    ``min_sample_size`` occurrences, which bounds the error. Buckets with more potential matches are
    sampled with higher probability, so a few hot keys cannot be missed.
    """
    grams = extract_partitioned_grams(
        _with_doc_hash(corpus), "doc", lengths
    ).selectExpr(
        "n",
        "doc",
        f"ref = {EDITION_SIDE} AS in_edition",
        "xxhash64(gram) AS gram",
        f"shiftrightunsigned(xxhash64(gram), {64 - _BUCKET_BITS}) AS bucket",
    )
    side_counts = (
        F.expr("count_if(in_edition) AS src"),
        F.expr("count_if(NOT in_edition) AS dst"),
    )
    typical_pairs = (
        "greatest(avg(src) OVER (PARTITION BY n) * avg(dst) OVER (PARTITION BY n), 1)"
    )
    min_rate = f"{min_sample_size} / sum(src + dst) OVER (PARTITION BY n)"
    sample_prob = f"least(greatest({min_rate}, {sample_rate}D) * greatest(src / {typical_pairs} * dst, 1), 1)"
    sampled_buckets = (
        grams.groupBy("n", "bucket")
        .agg(*side_counts)
        .selectExpr("n", "bucket", f"{sample_prob} AS chance")
        .filter(f"bucket + 0.5 < chance * {1 << _BUCKET_BITS}")
    )
    # The number of buckets is bounded regardless of corpus size, so they are safe to broadcast.
    totals = (
        grams.join(F.broadcast(sampled_buckets), ["n", "bucket"])
        .groupBy("n", "gram", "chance")
        .agg(*side_counts, F.count_distinct("doc").alias("docs"))
        .groupBy("n")
        .agg(
            F.expr("bigint(round(sum(1 / chance))) AS grams"),
            F.expr(
                f"bigint(round(sum(if(docs <= {max_docs}, src / chance * dst, 0)))) AS seeds"
            ),
        )
    )
    all_lengths = corpus.sparkSession.tvf.explode(F.lit(list(lengths))).toDF("n")
    return all_lengths.join(totals, "n", "left").fillna(0)


def _with_doc_number(corpus: DataFrame) -> DataFrame:
    """Materialize the texts with a small, compressible key ``doc``, one per ``ref`` and ``id``."""
    texts = corpus.selectExpr(
        "ref", "id", "text", "monotonically_increasing_id() AS doc"
    )
    texts = storage.materialize(texts, "rows")
    min_doc = "min(doc) OVER (PARTITION BY ref, id)"
    return storage.materialize(texts.withColumn("doc", F.expr(min_doc)), "texts")


def _deduplicate_and_rank_editions(doc_grams: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep one ``doc`` and ``src`` per distinct gram set. Larger sets get a lower ``src_doc``."""
    gram_sets = doc_grams.filter(f"ref = {EDITION_SIDE}").groupBy("doc")
    gram_sets = gram_sets.agg(
        F.expr("count(*) AS size"), F.expr("bit_xor(xxhash64(gram)) AS content")
    )
    by_content = gram_sets.join(texts.drop("text").hint("merge"), "doc").groupBy(
        "size", "content"
    )
    deduplicated = by_content.agg(
        F.expr("min(struct(xxhash64(ref, id) AS draw, id, doc)) AS first")
    )
    columns = "first.doc", "first.id AS src", "monotonically_increasing_id() AS src_doc"
    return storage.materialize(
        deduplicated.orderBy(F.desc("size"), "first").selectExpr(*columns), "ranks"
    )


def _rank_postings(table: pa.Table) -> pa.Table:
    table = table.sort_by([("gram", "ascending"), ("src_doc", "ascending")])
    gram_ids, numbers = counted_out(
        np.unique(table["gram"].to_numpy(), return_counts=True)[1]
    )
    is_edition = table["src_doc"].is_valid().to_numpy()
    edition_counts = np.bincount(gram_ids, is_edition).astype(np.int64)[gram_ids]
    numbers = pa.array(np.where(is_edition, numbers + 1, edition_counts))
    return table.append_column("number", numbers).filter(edition_counts > 0)


def _build_join_sides(
    doc_grams: DataFrame, editions: DataFrame, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return page grams with their edition count (``holders``), and edition postings.

    ``place`` is a posting's 1-based rank among the editions that contain its gram.
    """
    page_grams, postings = (
        doc_grams.filter(f"shared AND ref = {side}")
        for side in (OCR_SIDE, EDITION_SIDE)
    )
    postings = (
        lookup(postings.select("gram", "doc"), editions.drop("src"), "doc")
        .dropna()
        .drop("doc")
    )
    combined = page_grams.select("gram", "doc").unionByName(
        postings, allowMissingColumns=True
    )
    schema = "gram bigint, doc bigint, src_doc bigint, number bigint"
    combined = storage.materialize(
        by_bucket(combined, ["gram"], num_buckets, _rank_postings, schema), "sides"
    )
    return (
        combined.filter("doc IS NOT NULL").selectExpr(
            "doc", "gram", "number AS holders"
        ),
        combined.filter("doc IS NULL").selectExpr("gram", "src_doc", "number AS place"),
    )


def _count_votes(table: pa.Table) -> pa.Table:
    aggs = [("sure", "count"), ("sure", "sum")]
    votes = table.group_by(["doc", "src_doc"], use_threads=False).aggregate(aggs)
    names = "doc", "src_doc", "sure_count", "sure_sum"
    doc, src_doc, vote_counts, exact_counts = (
        votes[name].to_numpy().astype(np.int64) for name in names
    )
    order = np.lexsort((src_doc, -vote_counts, doc))
    docs, starts = np.unique(doc[order], return_index=True)
    candidates = {
        "doc": docs,
        "src_doc": src_doc[order[starts]],
        "overlap": exact_counts[order[starts]],
    }
    exact_counts[order[starts]] = 0
    return pa.table(
        candidates | {"bound": np.maximum.reduceat(exact_counts[order], starts)}
    )


def _find_top_candidates(
    page_grams: DataFrame, postings: DataFrame, limit: int, num_buckets: int
) -> DataFrame:
    """Return each page's top edition, its exact ``overlap``, and an upper ``bound`` for all others.

    Each gram votes for the first ``limit`` editions in its posting list. A gram with a longer list is
    checked only against the top edition, so the bound assumes that all other editions contain it.
    """
    votes = join_ranked_postings(page_grams, postings, limit, num_buckets)
    votes = votes.selectExpr("doc", "src_doc", f"holders <= {limit} AS sure")
    schema = "doc bigint, src_doc bigint, overlap bigint, bound bigint"
    candidates = by_bucket(votes, ["doc"], num_buckets, _count_votes, schema)
    candidates = storage.materialize(candidates, "leaders")
    frequent_grams = page_grams.filter(f"holders > {limit}").drop("holders")
    frequent_grams = frequent_grams.join(
        measured(candidates.select("doc", "src_doc")), "doc"
    )
    membership = postings.selectExpr("gram", "src_doc", "true AS held")
    increments = bundled_join(
        frequent_grams, membership, ["gram", "src_doc"], num_buckets, "left outer"
    )
    increments = increments.selectExpr("doc", "src_doc", "if(held, 1L, 0L)", "1L")
    totals = (F.sum(name).alias(name) for name in ("overlap", "bound"))
    return candidates.union(increments).groupBy("doc", "src_doc").agg(*totals)


@storage.stored("guesses")
def guess_editions(
    corpus: DataFrame,
    n: int = Collation.gram_length,
    share: float = 0.8,
    least_overlap: int = 50,
) -> DataFrame:
    """Match each OCR document to an edition ``src`` that shares many distinct grams with it, or null.

    The edition is guaranteed to have at least ``share`` of the maximum overlap, unless no edition
    reaches ``least_overlap``. Candidates are generated from rare grams, so a stock phrase found in
    every edition adds only a few rows per document. A document is scored against all editions, by
    ``find_best_editions``, only if its frequent grams could still yield a much better match. If tasks
    cannot open the scratch directory, such documents are retried with higher posting limits instead.
    """
    spark = corpus.sparkSession
    texts = _with_doc_number(corpus)
    num_buckets = bucket_count(texts)
    scratch_dir = storage.create_scratch_table_dir(spark, "pages")
    doc_grams = storage.materialize(
        counted_uses(extract_partitioned_grams(texts, "doc", [n]), num_buckets), "uses"
    )
    editions = _deduplicate_and_rank_editions(doc_grams, texts)
    (page_grams, postings), guesses = (
        _build_join_sides(doc_grams, editions, num_buckets),
        [],
    )
    is_resolved = F.expr(f"overlap >= {share} * bound OR bound < {least_overlap}")
    for limit in iter_posting_limits():
        candidates = storage.materialize(
            _find_top_candidates(page_grams, postings, limit, num_buckets), "guesses"
        )
        guesses.append(candidates.filter(is_resolved).select("doc", "src_doc"))
        if (
            unresolved := candidates.filter(~is_resolved).select("doc", "overlap")
        ).isEmpty():
            break
        page_grams = page_grams.join(measured(unresolved), "doc")
        if tasks_can_open(spark, scratch_dir):
            guesses.append(
                storage.materialize(
                    find_best_editions(page_grams, postings, scratch_dir), "best"
                )
            )
            break
        page_grams = storage.materialize(page_grams.drop("overlap"), "asked")
    matches = salted_join(
        reduce(DataFrame.union, guesses), editions.drop("doc"), "src_doc"
    )
    pages = texts.filter(f"ref = {OCR_SIDE}")
    return pages.join(matches.hint("merge"), "doc", "left").select("id", "src")
