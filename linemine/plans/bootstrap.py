"""Bootstrap an OCR model without manual labels: run OCR, mine labels, fine-tune and repeat.

The user supplies the model and its trainer. Spark distributes inference across the cluster.
"""

import logging
import subprocess
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import GENERATIONS, ocr_output_path
from linemine.functions.rowwise import make_row_udf
from linemine.operators.catalog import find_pending_pages
from linemine.plans.mining import Mining
from linemine.plans.stages import run_stage
from linemine.sinks.files import write_files
from linemine.sinks.tables import write_jsonl
from linemine.sources.files import file_status, fingerprint, read_named_files

log = logging.getLogger(__name__)


class OcrEngine(Protocol):
    """Interface for an OCR engine. Models are opaque paths that only the engine interprets."""

    def recognize(self, scans: DataFrame, model: str) -> DataFrame:
        """Replace the ``content`` of each scan (``path``) with its ALTO, or null on failure."""

    def train(self, start_model: str, training: str, lines: str, model: str) -> None:
        """Fine-tune on a training folder or its line table, saving to the empty folder ``model``."""


@dataclass(frozen=True)
class CommandOcrEngine:
    """OCR engine backed by two external commands, given as argument lists with placeholders.

    ``recognizer`` may use ``{model}`` and ``{image}``. It runs on the executors, reads one scan
    from stdin and writes its ALTO to stdout. ``trainer`` runs once, and may use ``{start_model}``,
    ``{training}``, ``{lines}`` and ``{model}``.
    """

    recognizer: Sequence[str]
    trainer: Sequence[str]

    def recognize(self, scans: DataFrame, model: str) -> DataFrame:
        template = list(self.recognizer)

        def run_ocr(image_path: str, content: bytes) -> bytes | None:
            command = [arg.format(model=model, image=image_path) for arg in template]
            result = subprocess.run(
                command, input=content, stdout=subprocess.PIPE, check=False
            )
            return result.stdout if result.returncode == 0 else None

        return scans.withColumn(
            "content", make_row_udf(run_ocr, "binary")("path", "content")
        )

    def train(self, start_model: str, training: str, lines: str, model: str) -> None:
        paths = dict(
            start_model=start_model, training=training, lines=lines, model=model
        )
        subprocess.run([arg.format(**paths) for arg in self.trainer], check=True)


def recognize_pending(
    mining: Mining,
    engine: OcrEngine,
    images_path: str,
    generation: str,
    model: str,
    suffixes: Sequence[str],
) -> None:
    """Run OCR on the scans that have no ALTO file in this generation and write the results.

    Failed scans are listed in the generation's ``unread.json`` and retried on the next run.
    """
    spark = mining.spark
    folder = f"{mining.ocr}/{generation}"
    storage.make_dir(spark, folder)

    def list_pending() -> DataFrame:
        scans = file_status(spark, images_path, mining.work_dir)
        return find_pending_pages(
            scans, file_status(spark, folder, mining.ocr), [generation], suffixes
        )

    # Scans that differ only by suffix map to the same output path, so process just one of them.
    scan_paths = (
        list_pending()
        .groupBy("alto_path")
        .agg(F.min("img").alias("path"))
        .select("path")
    )
    pages = engine.recognize(
        read_named_files(scan_paths, images_path, mining.work_dir), model
    )
    alto_files = pages.withColumn("path", ocr_output_path(F.lit(generation), "path"))
    write_files(alto_files.filter("content IS NOT NULL"), mining.ocr)

    report_path = f"{mining.folder_of(generation)}/unread.json"
    with storage.materialized(list_pending().select("img"), "unread") as failed:
        run_stage(
            spark,
            report_path,
            partial(write_jsonl, failed, report_path),
            fingerprint(failed),
        )
        if failed_count := failed.count():
            log.warning(
                "%s lists %d scans that could not be read", report_path, failed_count
            )


def bootstrap(
    mining: Mining,
    engine: OcrEngine,
    images_path: str,
    start_model: str,
    generations: Sequence[str] = GENERATIONS,
    suffixes: Sequence[str] = (".png",),
) -> list[str]:
    """Run OCR on all scans once per generation with the latest model. Return the new model paths.

    Every model is fine-tuned from ``start_model`` so that errors don't accumulate. The final model
    is trained on the combined labels of all generations. An interrupted run resumes without
    reprocessing completed pages.
    """
    spark, models = mining.spark, [start_model]

    def train(folder: str) -> None:
        storage.move_to_backup(spark, f"{folder}/model")
        storage.make_dir(spark, f"{folder}/model")
        engine.train(
            start_model, f"{folder}/training", f"{folder}/lines", f"{folder}/model"
        )

    for generation in generations:
        log.info("reading %s with %s", generation, models[-1])
        recognize_pending(mining, engine, images_path, generation, models[-1], suffixes)
        if generation == generations[-1]:
            folder, compiled = mining.pooled_folder, mining.pooled(generations)
        else:
            folder = mining.folder_of(generation)
            compiled = mining.compile(
                folder, mining.each_generation([generation])[generation]
            )
        run_stage(
            spark, f"{folder}/model", partial(train, folder), start_model, compiled
        )
        models.append(f"{folder}/model")
    return models[1:]
