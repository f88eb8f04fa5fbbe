"""Column expressions for file paths, which also serve as ids.

A scan is stored at ``images/<book>/<page>.png``. A generation is one OCR pass over all scans; it
writes the scan's text to ``<generation>/images/<book>/<page>.xml``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemine.functions.text import ColumnOrName

# The base model's OCR pass, followed by those of the two retrained models.
GENERATIONS = ("print", "gen1-print", "gen2-print")

_MAX_NAME_BYTES = 255
_IMAGE_SUFFIX = r"(?i)\.(png|jpg|tiff)\z"


def extract_generation(path: ColumnOrName) -> Column:
    """Return the segment before the first ``/``, or the whole path if there is none."""
    return F.substring_index(path, "/", 1)


def strip_generation(path: ColumnOrName) -> Column:
    """Return the path after the first ``/``, which identifies a page across generations."""
    return F.regexp_extract(path, "(?s)/(.*)", 1)


def book_key(path: ColumnOrName) -> Column:
    """Return the parent directory, or the path itself if it has none. Keys differ by generation."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def physical_book_key(path: ColumnOrName) -> Column:
    """Return an OCR file's directory without the generation, so keys match across generations."""
    return F.regexp_extract(path, "(?s)/(.*)/", 1)


def relative_id(path: ColumnOrName, root: str) -> Column:
    """Return the path relative to ``root``. Paths outside ``root`` are unchanged."""
    prefix = root.rstrip("/") + "/"
    relative_path = F.substr(path, F.lit(len(prefix) + 1))
    return F.when(F.startswith(path, F.lit(prefix)), relative_path).otherwise(
        F.concat(path)
    )


def is_hidden(path: ColumnOrName) -> Column:
    """Check whether the file name starts with ``.`` or ``_``, as marker and swap files do."""
    return F.regexp_like(F.substring_index(path, "/", -1), F.lit(r"\A[._]"))


def is_ocr_file(path: ColumnOrName) -> Column:
    return F.endswith(path, F.lit(".xml")) & ~is_hidden(path)


def is_image(path: ColumnOrName) -> Column:
    return F.regexp_like(path, F.lit(_IMAGE_SUFFIX))


def image_stem(img: ColumnOrName) -> Column:
    return F.regexp_replace(img, _IMAGE_SUFFIX, "")


def ocr_output_path(generation: ColumnOrName, img: ColumnOrName) -> Column:
    """Return the path of a scan's ALTO file for the given generation."""
    return F.concat(
        generation, F.lit("/"), F.regexp_replace(img, r"\.[^./]*\z", ""), F.lit(".xml")
    )


def is_unsafe(path: ColumnOrName) -> Column:
    """Check whether a path would escape its base directory or cannot be listed in a manifest."""
    return F.regexp_like(path, F.lit(r"\A/|(\A|/)\.\.(/|\z)|[\n\x00]"))


def is_unwritable(path: ColumnOrName) -> Column:
    """Check whether a path has a line break, an illegal XML character or an overlong segment."""
    has_long_segment = F.exists(
        F.split(path, "/"), lambda name: F.octet_length(name) > _MAX_NAME_BYTES
    )
    return (
        F.regexp_like(path, F.lit(r"[\x00-\x08\x0a-\x1f\ufffe\uffff]"))
        | has_long_segment
    )


def normalize_path(path: ColumnOrName) -> Column:
    """Remove redundant empty and ``.`` segments from a relative path."""
    return F.regexp_replace(path, r"(?<![^/])\.?/", "")
