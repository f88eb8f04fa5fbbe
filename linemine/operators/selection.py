"""Select scored lines for training and deduplicate them to one label per line."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions.paths import book_key
from linemine.operators.groups import top_n_per_group

# Quality checks that a line must pass. The last one rejects partially aligned lines.
QUALITY_TESTS = {
    "rate": "matchRate > 0.5",
    "lead": "leadGap = 0",
    "tail": "tailGap = 0",
    "gap": "maxGap < 4",
    "length": "length = dstLength",
}
DEFAULT_FILTER = " AND ".join(QUALITY_TESTS.values())

PAGE_KEY = ("img", "width", "height")
BOX_KEY = (*PAGE_KEY, "begin", "x", "y", "w", "h")
LINE_KEY = ("img", "lineID")
LINE_ORDER = ("matchRate", "id", "srcText")


def union_generations(*line_tables: DataFrame) -> DataFrame:
    """Union the scored lines of several generations, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), line_tables
    )


def filter_by_quality(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Keep the lines that satisfy a SQL predicate. A null result counts as false."""
    return lines.filter(predicate)


def top_lines_per_book(lines: DataFrame, n: int) -> DataFrame:
    """Return ``id`` and ``lineID`` of each book's top ``n`` rows by ``matchRate``.

    Groups by the ``book`` column if present, otherwise by the folder of ``id``.
    """
    book_col = "book" if "book" in lines.columns else book_key("id").alias("book")
    order_cols = ("matchRate", "id", "lineID")
    order_by = [F.desc_nulls_last(name) for name in order_cols]
    return top_n_per_group(
        lines.select(book_col, *order_cols), ["book"], order_by, n
    ).select("id", "lineID")


def filter_by_line_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows whose ``id`` and ``lineID`` are in ``keys``. A null ``lineID`` never matches."""
    return lines.join(keys, ["id", "lineID"], "left_semi")


def cap_per_book(lines: DataFrame, n: int | None) -> DataFrame:
    """Keep each book's top ``n`` lines so that large books don't dominate. None or 0 keeps all."""
    return filter_by_line_keys(lines, top_lines_per_book(lines, n)) if n else lines


def select_lines(
    lines: DataFrame, predicate: str = DEFAULT_FILTER, per_book: int | None = None
) -> DataFrame:
    """Filter lines by quality, then limit the number of lines per book."""
    return cap_per_book(filter_by_quality(lines, predicate), per_book)


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop lines with a null page, bounding box or label column."""
    return lines.dropna(subset=[*BOX_KEY, "srcText"])


def drop_unidentified(lines: DataFrame) -> DataFrame:
    """Drop lines with a null image, line ID or label."""
    return lines.dropna(subset=[*LINE_KEY, "srcText"])


def _max_row_per_key(
    lines: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    max_row = F.max(F.struct(*order_cols)).alias("best")
    aggregated = lines.groupBy(*key_cols).agg(max_row, F.count("*").alias("candidates"))
    return aggregated.select(*key_cols, "best.*", "candidates")


def deduplicate_by_box(
    lines: DataFrame, key_cols: Sequence[str] = BOX_KEY
) -> DataFrame:
    """Keep one label per bounding box: highest ``matchRate``, then greatest ``srcText``."""
    return _max_row_per_key(drop_incomplete(lines), key_cols, ("matchRate", "srcText"))


def deduplicate_by_line(lines: DataFrame) -> DataFrame:
    """Keep the best label per image and line ID, along with its source OCR file (``id``)."""
    return _max_row_per_key(drop_unidentified(lines), LINE_KEY, LINE_ORDER)


def cap_per_physical_book(lines: DataFrame, per_book: int) -> DataFrame:
    """Deduplicate lines across generations, then keep the top ``per_book`` per physical book."""
    deduplicated = deduplicate_by_line(lines).withColumn("book", book_key("img"))
    order_by = [F.desc(name) for name in ("matchRate", *LINE_KEY)]
    top_lines = top_n_per_group(
        deduplicated.drop("candidates"), ["book"], order_by, per_book
    )
    return top_lines.select("book", "place", *LINE_KEY, "id", "matchRate", "srcText")
