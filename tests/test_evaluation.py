"""Test label precision and retraining gain on full tables against a Python reference implementation."""

from collections import Counter
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest

from linemine.functions.paths import GENERATIONS
from linemine.operators import evaluation
from linemine.queries import reports
from tests import brute_force as plain
from tests.support import collect_records, table

line_key = itemgetter("img", "lineID")


def get_ground_truth(collection: str) -> dict[tuple, set[str]]:
    transcriptions = (
        row for row in table(collection, "transcriptions") if row["text"] is not None
    )
    rows_by_line = plain.group_rows(transcriptions, line_key)
    return {
        key: {plain.normalize_label(row["text"]) for row in rows}
        for key, rows in rows_by_line.items()
    }


def iter_proofread_lines(collection: str):
    for doc in sorted(table(collection, "proofread_docs"), key=itemgetter("id")):
        if doc["pages"] and doc["text"] is not None:
            for span in doc["lineIDs"] or []:
                text = doc["text"][span["start"] : span["start"] + span["length"]]
                yield doc["id"], span["start"], (
                    doc["pages"][0]["id"],
                    span["id"],
                ), text


def test_labels_are_evaluated_against_ground_truth_transcriptions(spark, collection):
    rows = collect_records(reports.label_precision(spark, collection))
    ground_truth = get_ground_truth(collection)
    assert len(set(map(itemgetter("id", "begin"), rows))) == len(rows)
    for (band, _), group in plain.group_rows(rows, itemgetter("band", "good")).items():
        precision = sum(row["correct"] for row in group) / len(group)
        for row in group:
            assert row["correct"] == (
                plain.normalize_label(row["srcText"]) in ground_truth[line_key(row)]
            )
            assert (band, row["labels"], row["precision"]) == (
                int(10 * row["matchRate"]),
                len(group),
                precision,
            )

    editions_text = plain.normalize_label(" ".join(plain.texts(collection)[0].values()))
    matchable_lines = {
        (doc_id, begin)
        for doc_id, begin, key, text in iter_proofread_lines(collection)
        for transcription in ground_truth.get(key, ())
        if len(text) > 30 and f" {transcription} " in editions_text
        if 10 * plain.edit_distance(plain.normalize_label(text), transcription)
        < len(text)
    }
    correct_lines = {(row["id"], row["begin"]) for row in rows if row["correct"]}
    assert len(matchable_lines & correct_lines) >= 0.8 * len(matchable_lines) > 0


@pytest.mark.parametrize("images_per_bucket", [3, 50_000])
def test_gain_and_confidence_interval_match_reference_bootstrap(
    spark, collection, monkeypatch, images_per_bucket
):
    monkeypatch.setattr(evaluation, "_IMAGES_PER_BUCKET", images_per_bucket)
    unambiguous_truth = {
        key: min(texts)
        for key, texts in get_ground_truth(collection).items()
        if len(texts) == 1
    }
    edit_distances = {}
    for doc_id, _, key, text in iter_proofread_lines(collection):
        if unambiguous_truth.get(key):
            distance = plain.edit_distance(
                plain.normalize_label(text), unambiguous_truth[key]
            )
            edit_distances.setdefault((doc_id.split("/")[0], key), distance)

    actual = {
        row.generation: row
        for row in reports.retraining_gain(spark, collection).collect()
    }
    assert set(actual) == set(GENERATIONS[1:])
    for old_gen, new_gen in pairwise(GENERATIONS):
        totals_by_image = Counter()
        for key, transcription in unambiguous_truth.items():
            if (old_gen, key) in edit_distances and (new_gen, key) in edit_distances:
                totals_by_image[key[0]] += np.array(
                    [
                        1,
                        len(transcription),
                        edit_distances[old_gen, key],
                        edit_distances[new_gen, key],
                    ]
                )
        image_totals = np.array(list(totals_by_image.values()))
        num_lines, num_chars, edits_before, edits_after = image_totals.sum(axis=0)
        gain = (edits_before - edits_after) / num_chars
        num_images = len(image_totals)
        assert actual[new_gen][1:7] == (
            num_images,
            num_lines,
            num_chars,
            edits_before,
            edits_after,
            gain,
        )
        resample_counts = np.random.default_rng(0).multinomial(
            num_images, [1 / num_images] * num_images, 50_000
        )
        _, num_chars, edits_before, edits_after = (resample_counts @ image_totals).T
        bounds = np.quantile(
            (edits_before - edits_after) / num_chars,
            [0.01, 0.05, 0.95, 0.99],
            method="nearest",
        )
        assert bounds[0] <= actual[new_gen].low <= bounds[1]
        assert bounds[2] <= actual[new_gen].high <= bounds[3]
