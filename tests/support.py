"""Helpers for building small test inputs and comparing results as multisets of rows."""

import random
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemine import schemas
from linemine.queries.collection import TABLE_SCHEMAS

ALTO_NAMESPACE = "http://www.loc.gov/standards/alto/ns-v4#"


@cache
def table(collection: str, name: str) -> list[dict]:
    return pq.read_table(f"{collection}/{name}.parquet").to_pylist()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(collection: str, statement: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.register(name, pq.read_table(f"{collection}/{name}.parquet"))
    return connection.sql(statement).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 12) if isinstance(value, float) else value


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Accepts dicts, tuples or DataFrames."""
    actual, expected = (
        Counter(
            map(
                _to_hashable,
                collect_records(rows) if hasattr(rows, "toArrow") else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"


def make_df(spark, rows, schema: str):
    struct_type = StructType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), struct_type)


def make_scored_line(**overrides) -> dict:
    """Build a scored line that passes the default filter, then apply any overrides."""
    text = overrides.get("srcText") or "a fair line "
    line = dict(
        id="print/images/b/p.xml", nlines=1, begin=0, lineID="l1", src="edition"
    )
    line |= dict(dstText=text, srcAlg=text, dstAlg=text, srcOrig=text, srcText=text)
    line |= dict(
        matches=len(text), length=len(text.strip()), dstLength=len(text.strip())
    )
    line |= dict(img="images/b/p.png", width=1000, height=1400, x=10, y=20, w=300, h=30)
    line |= dict(matchRate=0.9, maxGap=0, leadGap=0, tailGap=0, digitMatch=1.0)
    return line | overrides


def scored_lines(spark, *row_overrides: dict):
    return make_df(
        spark,
        (make_scored_line(**overrides) for overrides in row_overrides),
        schemas.LINE_SCHEMA,
    )


def corpus(spark, editions: dict, pages: dict):
    sides = ((schemas.EDITION_SIDE, editions), (schemas.OCR_SIDE, pages))
    rows = [
        (ref, *document) for ref, documents in sides for document in documents.items()
    ]
    return make_df(spark, rows, "ref int, id string, text string")


def make_alto_xml(layout: str, image: str = "images/b/p.png") -> str:
    return (
        f'<alto xmlns="{ALTO_NAMESPACE}"><Description><sourceImageInformation>'
        f"<fileName>{escape(image)}</fileName></sourceImageInformation></Description>"
        f"<Layout>{layout}</Layout></alto>"
    )


def make_alto_page(lines: list[str], image: str = "images/b/p.png") -> bytes:
    """Build an ALTO OCR file with 10-pixel-wide characters and 40-pixel line spacing."""
    layout = []
    for row, line in enumerate(lines):
        layout.append(
            f'<TextLine ID="l{row + 1}" HPOS="0" VPOS="{40 * row}" BASELINE="0 9 90 9">'
        )
        left = 0
        for word in line.split():
            bbox = (
                f'HPOS="{left}" VPOS="{40 * row}" WIDTH="{10 * len(word)}" HEIGHT="30"'
            )
            layout.append(f"<String CONTENT={quoteattr(word)} {bbox}/><SP/>")
            left += 10 * len(word) + 10
        layout.append("</TextLine>")
    return make_alto_xml(
        f'<Page WIDTH="1000" HEIGHT="1400">{"".join(layout)}</Page>', image
    ).encode()


def write_tree(root: Path, files: dict) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def snapshot_mtimes(root: Path, pattern: str = "*") -> dict[str, int]:
    """Map the relative path of each matching file under root to its modification time."""
    files = (path for path in Path(root).rglob(pattern) if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuvwyz"
) -> str:
    """Generate random words that are unlikely to repeat an n-gram by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def wrap_lines(text: str, words_per_line: int = 7) -> list[str]:
    words = text.split()
    return [
        " ".join(words[n : n + words_per_line])
        for n in range(0, len(words), words_per_line)
    ]


def add_ocr_noise(text: str, error_rate: float, seed: int = 0) -> str:
    """Simulate OCR errors with random substitutions, deletions and insertions, preserving newlines."""
    rng = random.Random(seed)

    def corrupt(character: str) -> str:
        if character == "\n" or rng.random() >= error_rate:
            return character
        noise_char = rng.choice("abcdefghiklmnoprstuvwyz")
        return rng.choice(
            [noise_char, noise_char, noise_char, "", character + noise_char]
        )

    return "".join(map(corrupt, text))
