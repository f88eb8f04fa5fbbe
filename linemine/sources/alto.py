"""Parse ALTO v4 files, the XML format that OCR engines use for page text and layout.

Lines can appear at any depth and under any namespace prefix, which a fixed ``from_xml`` schema
cannot express, so each file is parsed once in Python, in Arrow batches.
"""

import re
from decimal import Decimal
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from linemine import schemas
from linemine.functions.paths import is_ocr_file
from linemine.functions.relabel import BOX_ATTRIBUTES
from linemine.functions.rowwise import make_row_udf
from linemine.sources.files import read_files

NAMESPACE_SUFFIX = "/alto/ns-v4#"
PAGE_ATTRIBUTES = ("PHYSICAL_IMG_NR", "WIDTH", "HEIGHT")

_NUMBER_PATTERN = re.compile(r"-?[0-9]{1,9}(\.[0-9]+)?")
_INTEGER_BOX_PATTERN = re.compile(r"[0-9]{1,9} [0-9]{1,9} [0-9]{1,9} [0-9]{1,9}")
_XML_ENCODING_PATTERN = re.compile(rb"<\?xml[^>]*?encoding\s*=\s*[\"']([\w.-]+)")
_UTF32_BOMS = (b"\xff\xfe\x00\x00", b"\x00\x00\xfe\xff")

_PARSED_SCHEMA = (
    schemas.OCR_DOC_SCHEMA.replace("id string", "status string", 1)
    + ", counts array<struct<n_lines:int,n_words:int>>"
)
_LABELLED_PAGE_SCHEMA = (
    "fileName string, pageWidth string, pageHeight string, "
    "lines array<struct<lineID:string,baseline:string,points:string,"
    "content:string,hpos:string,vpos:string,width:string,height:string>>"
)


class InvalidAltoError(ValueError):
    """Raised when an ALTO file is invalid. The message is the file's status code."""


def prepare_xml_input(content: bytes) -> bytes | str:
    """Decode content if needed, as the XML parser only supports Western and UTF-16 encodings."""
    if content.startswith(_UTF32_BOMS):
        return content.decode("utf-32")
    encoding_match = _XML_ENCODING_PATTERN.match(content)
    if encoding_match and encoding_match[1].upper() != b"UTF-8":
        return content.decode(encoding_match[1].decode())
    return content


def parse_alto_root(content: bytes | None) -> tuple[ElementTree.Element, str, str]:
    """Parse a file and return its root element, namespace (in braces) and image file name."""
    if not content:
        raise InvalidAltoError("empty")
    try:
        root = ElementTree.fromstring(prepare_xml_input(content))
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        raise InvalidAltoError("malformed") from error
    ns = root.tag[: root.tag.rfind("}") + 1]
    if not ns.endswith(NAMESPACE_SUFFIX + "}"):
        raise InvalidAltoError("namespace")
    for image_info in root.iter(ns + "sourceImageInformation"):
        for child in image_info:
            if child.tag == ns + "fileName":
                return root, ns, "".join(child.itertext()).strip()
    raise InvalidAltoError("no_file_name")


def _parse_number(value: str) -> int:
    if not _NUMBER_PATTERN.fullmatch(value):
        raise InvalidAltoError("bad_number")
    return round(Decimal(value))


def _parse_coords(word: dict[str, str]) -> tuple[int, ...]:
    values = [word.get(name, "") for name in BOX_ATTRIBUTES]
    x, y, w, h = map(
        int if _INTEGER_BOX_PATTERN.fullmatch(" ".join(values)) else _parse_number,
        values,
    )
    return x, y, w, h, h


def read_layout(
    root: ElementTree.Element, ns: str, image_name: str
) -> tuple[str, list, list, list]:
    """Extract the text, line spans, pages with word boxes, and per-page line and word counts."""
    pages = [
        (
            page,
            [
                (line, [word.attrib for word in line.iter(ns + "String")])
                for line in lines
            ],
        )
        for page in root.iter(ns + "Page")
        for lines in [page.iter(ns + "TextLine")]
    ]
    if any(
        "CONTENT" not in word
        for _, lines in pages
        for _, words in lines
        for word in words
    ):
        raise InvalidAltoError("no_content")

    texts, spans, layouts, counts = [], [], [], []
    offset = 0
    for page, lines in pages:
        regions = []
        for line, words in lines:
            text = ""
            for word in words:
                content = word["CONTENT"]
                text += f" {content}" if text[-1:].strip() else content
                if "HPOS" in word:
                    regions.append(
                        (
                            offset + len(text) - len(content),
                            len(content),
                            _parse_coords(word),
                        )
                    )
            texts.append(text + "\n")
            spans.append((offset, len(text) + 1, line.get("ID")))
            offset += len(text) + 1
        layouts.append(
            (
                image_name,
                *(_parse_number(page.get(key, "0")) for key in PAGE_ATTRIBUTES),
                regions,
            )
        )
        counts.append((len(lines), sum(len(words) for _, words in lines)))
    return "".join(texts), spans, layouts, counts


def _parse(content: bytes | None) -> tuple:
    try:
        return "ok", *read_layout(*parse_alto_root(content))
    except InvalidAltoError as error:
        return str(error), None, None, None, None


def _labels(path: str, content: bytes) -> tuple:
    try:
        root, ns, image_name = parse_alto_root(content)
    except InvalidAltoError as error:
        raise ValueError(f"cannot use the training file {path}: {error}") from error

    def get_first_attributes(elements) -> dict[str, str]:
        return next((element.attrib for element in elements), {})

    lines = []
    for line in root.iter(ns + "TextLine"):
        points = get_first_attributes(line.iter(ns + "Polygon")).get("POINTS")
        word = get_first_attributes(
            child for child in line if child.tag == ns + "String"
        )
        box = map(word.get, BOX_ATTRIBUTES)
        lines.append(
            (line.get("ID"), line.get("BASELINE"), points, word.get("CONTENT"), *box)
        )
    page = get_first_attributes(root.iter(ns + "Page"))
    file_name = root.findtext(f".//{ns}sourceImageInformation/{ns}fileName", image_name)
    return file_name, page.get("WIDTH"), page.get("HEIGHT"), lines


def parse_alto(files_df: DataFrame) -> DataFrame:
    """Parse each non-hidden ``.xml`` file, adding a ``status`` and, if ``ok``, the document fields.

    The error statuses are, in order of precedence: ``empty``, ``malformed``, ``namespace``,
    ``no_file_name``, ``no_content`` (a word has no text) and ``bad_number``.
    """
    parsed_col = make_row_udf(_parse, _PARSED_SCHEMA)("content").alias("parsed")
    return (
        files_df.filter(is_ocr_file("path"))
        .select("*", parsed_col)
        .select(*files_df.columns, "parsed.*")
    )


def get_valid_documents(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid OCR documents from ``parse_alto`` output, with any ``extra_cols``."""
    return parsed_df.filter("status = 'ok'").selectExpr(
        "path AS id", "text", "lineIDs", "pages", *extra_cols
    )


def get_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid files from ``parse_alto`` output, each with its failure ``reason``."""
    return parsed_df.filter("status != 'ok'").selectExpr(
        "path", "modificationTime", "status AS reason"
    )


def read_alto(
    spark: SparkSession, source: str, work_dir: str | None = None, strict: bool = True
) -> DataFrame:
    """Read OCR documents from a file source. If ``strict``, fail on an invalid file, naming it."""
    parsed_df = parse_alto(read_files(spark, source, work_dir, is_ocr_file("path")))
    if strict:
        error_expr = "raise_error(concat('cannot use ', path, ': ', status))"
        parsed_df = parsed_df.filter(f"if(status = 'ok', true, {error_expr})")
    return get_valid_documents(parsed_df)


def extract_page_metadata(parsed_df: DataFrame) -> DataFrame:
    """Return one row per page of each valid file, with its image, size and line and word counts."""
    pages_df = get_valid_documents(parsed_df, "counts").selectExpr(
        "id", "posexplode(arrays_zip(pages, counts)) AS (index, page)"
    )
    return pages_df.selectExpr(
        "id",
        "index + 1 AS page_no",
        "page.pages.id AS img",
        "page.pages.seq",
        "page.pages.width",
        "page.pages.height",
        "page.counts.*",
        "size(page.pages.regions) AS n_boxed",
    )


def parse_labelled_pages(files_df: DataFrame) -> DataFrame:
    """Parse generated or patched training files and their ``lines``, keeping values as strings."""
    page_col = make_row_udf(_labels, _LABELLED_PAGE_SCHEMA)("path", "content")
    return files_df.select("path", page_col.alias("page")).select("path", "page.*")


def parse_labelled_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``parse_labelled_pages`` into one row per line; ``seq`` starts at 1 in each file."""
    page_cols = ("path", "fileName", "pageWidth", "pageHeight")
    lines_df = parse_labelled_pages(files_df).selectExpr(
        *page_cols, "posexplode(lines) AS (index, line)"
    )
    return lines_df.selectExpr(*page_cols, "index + 1 AS seq", "line.*")
