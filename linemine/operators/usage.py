"""Usage and coverage statistics for the source editions of the selected lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions.paths import physical_book_key
from linemine.functions.text import flatten_newlines, strip
from linemine.operators.graph import connected_components
from linemine.operators.groups import top_n_per_group, with_group_counts
from linemine.operators.search import find_first_occurrences


def count_lines_per_book_and_edition(lines: DataFrame) -> DataFrame:
    """Count the distinct ``lines`` per physical ``book`` and source edition (``src``)."""
    distinct_lines = lines.select("id", "begin", "src").dropna().distinct()
    return distinct_lines.groupBy(physical_book_key("id").alias("book"), "src").agg(
        F.expr("count(*) lines")
    )


def top_editions_per_book(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return each book's ``n`` most used editions, with their ``share`` of the book's lines."""
    counts = count_lines_per_book_and_edition(lines)
    totals = counts.groupBy("book").agg(F.sum("lines").alias("total"))
    top_editions = top_n_per_group(counts, ["book"], [F.desc("lines"), "src"], n).join(
        totals, "book"
    )
    return top_editions.selectExpr(
        "book", "place", "src", "lines", "lines / total AS share"
    )


def cluster_books_and_editions(lines: DataFrame, min_lines: int = 3) -> DataFrame:
    """Cluster books and editions into connected components linked by shared text.

    Each component (``family``) is named after its lexicographically smallest book. A few large
    components indicate low diversity in the training data.
    """
    pair_counts = count_lines_per_book_and_edition(lines).filter(
        f"lines >= {min_lines}"
    )
    # A component's minimum node is always a book, because 'book' sorts before 'edition'.
    edges = pair_counts.selectExpr("'book:' || book AS a", "'edition:' || src AS b")
    members = connected_components(edges).selectExpr(
        "substring_index(node, ':', 1) AS kind",
        "substr(node, instr(node, ':') + 1) AS name",
        "substr(root, instr(root, ':') + 1) AS family",
    )
    members_with_counts = with_group_counts(
        members, "family", n_books="kind = 'book'", n_editions="kind = 'edition'"
    )
    return members_with_counts.select("kind", "name", "family", "n_books", "n_editions")


def compute_edition_coverage(lines: DataFrame, editions: DataFrame) -> DataFrame:
    """Count each edition's distinct ``labels``, labels ``found`` and characters ``covered``.

    Only a label's first occurrence counts. Overlaps are merged using bitmasks over 64-character
    blocks. Unlike sorting by offset, this avoids sending all of an edition's labels to one task.
    """
    label = F.regexp_replace(strip("srcText"), r"-\z", "")
    needles = lines.select("src", label.alias("needle")).filter("needle != ''")
    texts = editions.select(
        "id", flatten_newlines(F.coalesce("text", F.lit(""))).alias("text")
    )
    first_bit = "greatest(at - block * 64, 0)"
    last_bit = "least(at + length(needle) - 1 - block * 64, 63)"
    mask = f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit})"
    blocks = (
        find_first_occurrences(needles, texts)
        .selectExpr(
            "*",
            """posexplode_outer(sequence(shiftright(at, 6), shiftright(at + length(needle) - 1, 6)))
                AS (index, block)""",
        )
        .groupBy("src", "block")
        .agg(
            F.expr("count_if(coalesce(index, 0) = 0) AS labels"),
            F.expr("count_if(index = 0) AS found"),
            F.expr(f"bit_or({mask}) FILTER (WHERE at IS NOT NULL) AS mask"),
        )
    )
    totals = blocks.groupBy(F.col("src").alias("id")).agg(
        *map(
            F.expr,
            ["sum(labels) labels", "sum(found) found", "sum(bit_count(mask)) covered"],
        )
    )
    text_lengths = texts.selectExpr("id", "bigint(length(text)) AS chars")
    return text_lengths.join(totals.hint("merge"), "id", "left").fillna(0)
