"""Read the format and pixel dimensions of page scans from their headers.

Scans account for nearly all of a collection's size, so pixel data is never decoded and, where
possible, not fetched.
"""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import is_image
from linemine.functions.rowwise import make_row_udf
from linemine.session import repartition_fixed
from linemine.sources.files import is_packed, list_files, read_files
from linemine.sources.stores import tasks_can_open
from linemine.storage import task_filesystem

_SIZE_SCHEMA = "format string, iw int, ih int"
_SIZE_ARROW_TYPE = pa.struct(
    {"format": pa.string(), "iw": pa.int32(), "ih": pa.int32()}
)

# JPEG markers: start of frame, standalone (no length field), and those only valid after the frame header.
_JPEG_SOF_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_STANDALONE_MARKERS = {0x01, *range(0xD0, 0xD9)}
_JPEG_HEADER_END_MARKERS = {0xD9, 0xDA}

# TIFF tags for width and height, and the struct format of each unsigned field type.
_TIFF_SIZE_TAGS = (256, 257)
_TIFF_TYPES = {1: "B", 3: "H", 4: "I", 16: "Q"}


def _read_struct(stream: BinaryIO, fmt: str) -> tuple:
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def _read_png_size(stream: BinaryIO) -> tuple[int, int] | None:
    chunk_type, width, height = _read_struct(stream, ">12x4sII")
    return (width, height) if chunk_type == b"IHDR" else None


def _read_jpeg_size(stream: BinaryIO) -> tuple[int, int] | None:
    """Read the size from the frame header, skipping whole segments to avoid embedded thumbnails."""
    while stream.read(1) == b"\xff":
        marker = 0xFF
        while marker == 0xFF:
            (marker,) = _read_struct(stream, "B")
        if marker in _JPEG_SOF_MARKERS:
            height, width = _read_struct(stream, ">3xHH")
            return width, height
        if marker in _JPEG_HEADER_END_MARKERS:
            break
        if marker not in _JPEG_STANDALONE_MARKERS:
            (length,) = _read_struct(stream, ">H")
            stream.read(max(length - 2, 0))
    return None


def _read_tiff_size(stream: BinaryIO) -> tuple[int, int] | None:
    byte_order = "<" if stream.read(2) == b"II" else ">"
    is_bigtiff = _read_struct(stream, byte_order + "H") == (43,)
    offset_fmt, count_fmt, entry_fmt = (
        ("4xQ", "Q", "HH8x") if is_bigtiff else ("I", "H", "HH4x")
    )
    (ifd_offset,) = _read_struct(stream, byte_order + offset_fmt)
    stream.seek(min(ifd_offset, stream.seek(0, io.SEEK_END)))
    dimensions = {}
    for _ in range(*_read_struct(stream, byte_order + count_fmt)):
        tag, field_type = _read_struct(stream, byte_order + entry_fmt)
        value = stream.read(8 if is_bigtiff else 4)
        if tag in _TIFF_SIZE_TAGS and field_type in _TIFF_TYPES:
            (dimensions[tag],) = struct.unpack_from(
                byte_order + _TIFF_TYPES[field_type], value
            )
            if len(dimensions) == len(_TIFF_SIZE_TAGS):
                return tuple(dimensions[tag] for tag in _TIFF_SIZE_TAGS)
    return None


_FORMATS = (
    ("png", b"\x89PNG\r\n\x1a\n", _read_png_size),
    ("jpeg", b"\xff\xd8", _read_jpeg_size),
    ("tiff", (b"II*\x00", b"MM\x00*", b"II+\x00", b"MM\x00+"), _read_tiff_size),
)


def parse_image_header(stream: BinaryIO) -> tuple[str, int, int] | None:
    """Return an image's format, width and height, or None if it is unsupported or truncated."""
    signature = stream.read(8)
    stream.seek(0)
    for format_name, signatures, read_size in _FORMATS:
        if signature.startswith(signatures):
            try:
                size = read_size(stream)
            except struct.error:
                return None
            return (format_name, *size) if size and max(size) < 2**31 else None
    return None


def extract_image_sizes(files_df: DataFrame) -> DataFrame:
    """Return ``img``, ``format``, ``iw`` and ``ih`` per image file, with nulls if unreadable."""

    def parse_size(content: bytes) -> tuple[str, int, int] | None:
        return parse_image_header(io.BytesIO(content))

    sizes_df = files_df.filter(is_image("path")).withColumn(
        "size", make_row_udf(parse_size, _SIZE_SCHEMA)("content")
    )
    return sizes_df.selectExpr("path AS img", "size.*")


def read_image_sizes(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Read image sizes from a file source, fetching only headers if tasks can open it directly."""
    root = storage.qualify_path(spark, source)
    if is_packed(source) or not tasks_can_open(spark, root):
        return extract_image_sizes(
            read_files(spark, source, work_dir, is_image("path"))
        )

    @F.arrow_udf(_SIZE_SCHEMA)
    def read_size_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = task_filesystem(root)
        for names in batches:
            sizes = []
            for name in names.to_pylist():
                with io.BufferedReader(
                    fs.open_input_file(f"{base_path}/{name}")
                ) as stream:
                    sizes.append(parse_image_header(stream))
            yield pa.array(sizes, _SIZE_ARROW_TYPE)

    images_df = repartition_fixed(
        list_files(spark, source, work_dir).filter(is_image("path")), "name"
    )
    return images_df.withColumn("size", read_size_udf("name")).selectExpr(
        "path AS img", "size.*"
    )
