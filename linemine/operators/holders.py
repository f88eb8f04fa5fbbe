"""Posting-list joins for finding each page's best edition without joining all of a gram's postings.

``postings`` has a row for each ``gram`` of each edition ``src_doc``, with the edition's ``size``.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.groups import top_n_per_group
from linemine.operators.joins import many_to_many_join, salted_join

_LIMIT_GROWTH_FACTOR = 8


def iter_posting_limits() -> Iterator[int]:
    """Yield the per-gram posting limit for each search round. The sequence is infinite."""
    return (_LIMIT_GROWTH_FACTOR**power for power in count(1))


def join_top_postings(queries: DataFrame, postings: DataFrame, limit: int) -> DataFrame:
    """Join each query row to the ``limit`` largest editions that contain its ``gram``.

    Editions are ranked in the same order for every gram, so common grams yield the same candidates.
    """
    top_postings = top_n_per_group(
        postings, ["gram"], [F.desc("size"), "src_doc"], limit
    ).drop("place")
    return many_to_many_join(
        queries, storage.materialize(top_postings, "holders"), "gram"
    )


def join_ranked_postings(
    queries: DataFrame, postings: DataFrame, limit: int, num_buckets: int
) -> DataFrame:
    """Like ``join_top_postings``, for postings whose per-gram rank is precomputed in ``place``."""
    return many_to_many_join(
        queries, postings.filter(f"place <= {limit}").drop("place"), "gram", num_buckets
    )


def with_gram_membership(df: DataFrame, postings: DataFrame) -> DataFrame:
    """Add a boolean ``held`` column: whether each row's ``src_doc`` contains its ``gram``."""
    join_key = F.struct("gram", "src_doc").alias("pair")
    membership = postings.select(join_key, F.lit(True).alias("held"))
    return (
        salted_join(df.select("*", join_key), membership, "pair")
        .drop("pair")
        .fillna(False, ["held"])
    )
