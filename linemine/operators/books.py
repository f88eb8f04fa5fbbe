"""Assemble each book's text from its latest OCR in page order, substituting mined labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions import paths
from linemine.functions.text import flatten_newlines, strip
from linemine.operators.documents import explode_line_spans
from linemine.operators.groups import with_running_totals
from linemine.operators.joins import salted_join


def get_latest_documents(
    docs: DataFrame, generations: Sequence[str] = paths.GENERATIONS
) -> DataFrame:
    """Return the latest generation's document for each path, ignoring unlisted generations."""
    rank = F.array_position(F.lit(list(generations)), paths.extract_generation("id"))
    latest_ids = (
        docs.filter(rank > 0)
        .groupBy(paths.strip_generation("id"))
        .agg(F.max_by("id", rank))
    )
    return docs.join(latest_ids.toDF("place", "id").hint("merge"), "id", "left_semi")


def book_output_path(book_col: str = "book") -> Column:
    """Return ``<book>/text.txt``, or a hashed file name if that path is unsafe or could collide."""
    default_path = F.when(F.col(book_col) == "", "text.txt").otherwise(
        F.concat(book_col, F.lit("/text.txt"))
    )
    is_reserved = F.regexp_like(
        book_col, F.lit(r"(\A|/)text\.txt(/|\z)|\Atext-[0-9a-f]{40}\.txt(/|\z)")
    )
    needs_hash = (
        is_reserved
        | paths.is_unsafe(default_path)
        | paths.is_unwritable(default_path)
        | (paths.normalize_path(default_path) != default_path)
    )
    return F.when(
        needs_hash, F.concat(F.lit("text-"), F.sha1(book_col), F.lit(".txt"))
    ).otherwise(default_path)


@storage.stored("book-lines")
def book_lines(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per line of each ``book``, with its 1-based ``line_no`` and ``start`` offset.

    ``id`` and ``begin`` locate the line in its OCR file. ``text`` is the line's label from
    ``labels`` (one per ``img`` and ``lineID``) if it is not blank, and otherwise the OCR text;
    ``from_edition`` is true when the label is used. Either is stripped and has its newlines
    flattened. Documents are sorted by the last number in the file name, so page 10 follows page 9,
    and then by path. A book does not need to fit in a single task.
    """
    lines = explode_line_spans(
        docs.withColumn("img", F.expr("get(pages, 0).id")), carried=["img"]
    )
    lines = lines.selectExpr(
        "id", "start AS begin", "line", "struct(img, lineID) AS key"
    )
    labels = labels.select(
        F.struct("img", "lineID").alias("key"), strip("srcText").alias("label")
    )
    labelled = salted_join(
        storage.materialize(lines, "lines"), labels.filter("label != ''"), "key"
    )
    numbers_expr = r"regexp_extract_all(substring_index(id, '/', -1), '[0-9]+', 0)"
    with_sort_keys = labelled.select(
        paths.physical_book_key("id").alias("book"),
        F.expr(
            f"ltrim('0', coalesce(try_element_at(({numbers_expr}), -1), '')) AS number"
        ),
        paths.strip_generation("id").alias("place"),
        "id",
        "begin",
        F.expr("label IS NOT NULL AS from_edition"),
        flatten_newlines(F.coalesce("label", strip("line"))).alias("text"),
    )
    # Sort by digit count, then as a string, because the number may overflow any integer type.
    sort_keys = F.length("number"), "number", "place", "begin"
    numbered = with_running_totals(
        with_sort_keys, "book", sort_keys, line_no="1", start="length(text) + 1"
    )
    return numbered.selectExpr(
        "book", "line_no + 1 AS line_no", "start", "id", "begin", "from_edition", "text"
    )
