"""Synthetic test corpora and brute-force reference helpers."""

import random
import re

from tests.support import make_df, random_text

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "size",
    "node",
    "kept",
    "shard",
    "row",
    "key",
    "count",
    "value",
    "position",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "?! 42",
    "x",
    "Ünï\u00a0cödé 語 𐐀\x00",
    "y" * 50_000,
]


def with_conflicting_columns(df):
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"map('mine', '{name}') AS {name}" for name in extra_columns)
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add the conflicting columns."""
    padded = ((*row, None)[:3] for row in rows)
    return with_conflicting_columns(
        make_df(spark, padded, "doc_id long, text string, lang string")
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    long_text = "\n".join(make_sentence(seed) for seed in range(12_000))
    texts = [*EDGE_CASE_TEXTS, long_text, make_sentence(1)]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, make_sentence(2))]


def make_sentence(seed: int, letters: str = "abcdefghiklmnoprstuvwyz") -> str:
    return (
        random_text(seed, random.Random(seed).randint(8, 20), letters).capitalize()
        + "."
    )


def paragraph(
    seed: int, lines: int = 5, letters: str = "abcdefghiklmnoprstuvwyz"
) -> str:
    return "\n".join(
        make_sentence(100_000 + seed * 100 + line, letters) for line in range(lines)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholder tokens."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
