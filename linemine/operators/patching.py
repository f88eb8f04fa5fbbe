"""Write labels into copies of the original ALTO files, preserving their polygons and baselines."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions.paths import is_ocr_file
from linemine.functions.relabel import relabel
from linemine.functions.rowwise import make_row_udf
from linemine.functions.text import strip, sanitize_xml_text
from linemine.operators.selection import deduplicate_by_line
from linemine.session import repartition_fixed
from linemine.sources.alto import (
    InvalidAltoError,
    parse_alto_root,
    read_layout,
    prepare_xml_input,
)

_PATCH_RESULT_SCHEMA = "problem string, content binary, n_written int, n_cleared int"


def build_patch_sets(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, then build a map from line ID to stripped label for each OCR file."""
    labels = (
        deduplicate_by_line(lines)
        .groupBy("id", "lineID")
        .agg(F.max("srcText").alias("srcText"))
    )
    entries = F.collect_list(F.struct("lineID", sanitize_xml_text(strip("srcText"))))
    return labels.groupBy("id").agg(F.map_from_entries(entries).alias("labels"))


def join_source_files(patches: DataFrame, files: DataFrame) -> DataFrame:
    """Add each patch set's original file as ``content``, which is null if the file is missing."""
    sources = files.filter(is_ocr_file("path")).selectExpr("path AS id", "content")
    # Force a merge join: XML compresses so well that Spark would underestimate and broadcast it.
    return repartition_fixed(patches, "id").join(sources.hint("merge"), "id", "left")


def resolve_image_path(image_name: str, file_id: str, work_dir: str) -> str:
    """Return an image's absolute path. Bare filenames resolve to the ALTO file's directory."""
    if "/" not in image_name:
        image_name = posixpath.join(posixpath.dirname(file_id), image_name)
    return posixpath.normpath(posixpath.join(work_dir, image_name))


def patch_alto(patches: DataFrame, files: DataFrame, work_dir: str) -> DataFrame:
    """Apply each patch set, returning one row with the patched ``content`` or a ``problem``.

    ``n_lines`` counts the input labels, ``n_written`` the relabelled lines and ``n_cleared`` the
    remaining lines. Their text is cleared so that raw OCR output is never used for training.
    """

    def patch_file(
        file_id: str, content: bytes | None, labels: list[tuple[str, str]]
    ) -> tuple:
        if content is None:
            return "missing", None, None, None
        try:
            root, ns, image = parse_alto_root(content)
            read_layout(root, ns, image)
        except InvalidAltoError as exc:
            return str(exc), None, None, None
        image = resolve_image_path(image, file_id, work_dir)
        return None, *relabel(prepare_xml_input(content), ns[1:-1], image, dict(labels))

    patched = make_row_udf(patch_file, _PATCH_RESULT_SCHEMA)(
        "id", "content", "labels"
    ).alias("patched")
    return (
        join_source_files(patches, files)
        .select(F.col("id").alias("path"), F.size("labels").alias("n_lines"), patched)
        .select("path", "n_lines", "patched.*")
    )
