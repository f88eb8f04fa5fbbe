"""Helpers for measuring a job's disk usage and generating synthetic input for it."""

import os
import threading
from collections.abc import Callable
from contextlib import suppress

from tests.support import add_ocr_noise, random_text, wrap_lines


def get_shuffle_dirs(spark) -> list[str]:
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return [directory.getPath() for directory in block_manager.localDirs()]


def get_file_sizes(dirs: list[str]) -> dict[str, int]:
    """Return the sizes of the shuffle and Parquet files under ``dirs``, keyed by file name."""
    sizes = {}
    for directory, _, names in (entry for root in dirs for entry in os.walk(root)):
        for name in (name for name in names if name.endswith((".data", ".parquet"))):
            with suppress(FileNotFoundError):
                sizes[name] = os.path.getsize(f"{directory}/{name}")
    return sizes


def measure_disk_usage(spark, job: Callable[[], object]) -> int:
    """Return the total bytes of new shuffle files and temporary tables observed while ``job`` runs."""
    dirs = [*get_shuffle_dirs(spark), spark.conf.get("spark.checkpoint.dir")]
    baseline = get_file_sizes(dirs)
    observed = {}
    done = threading.Event()

    def poll_file_sizes() -> None:
        while not done.wait(0.1):
            observed.update(get_file_sizes(dirs))

    (poller := threading.Thread(target=poll_file_sizes)).start()
    try:
        job()
    finally:
        done.set()
        poller.join()
    return sum(
        size
        for name, size in (observed | get_file_sizes(dirs)).items()
        if name not in baseline
    )


def make_noisy_corpus() -> tuple[dict, dict, int]:
    """Return synthetic editions, a page of each with light OCR noise, and the total character count."""
    editions = {f"e{n}": random_text(n, 700) for n in range(40)}
    pages = {
        f"p{n}": add_ocr_noise("\n".join(wrap_lines(random_text(n, 280))), 0.01, n)
        for n in range(40)
    }
    return editions, pages, sum(map(len, [*editions.values(), *pages.values()]))
