"""Corrections and quality metrics for a single aligned line.

An alignment is a pair of equal-length strings: the edition text (``src``) and the OCR text
(``dst``). In both, ``-`` marks a gap and U+2010 represents a literal hyphen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemine.functions.text import (
    ColumnOrName,
    split_chars,
    characters_where,
    flatten_newlines,
    fold_case,
    stripped_length,
    normalize_whitespace,
)

GAP = "-"
HYPHEN = "\u2010"
LONG_S = "\u017f"


def escape_hyphens(text: ColumnOrName) -> Column:
    """Replace literal hyphens with U+2010 to distinguish them from gaps."""
    return F.replace(text, F.lit(GAP), F.lit(HYPHEN))


def remove_gaps(aligned_text: ColumnOrName) -> Column:
    return F.replace(aligned_text, F.lit(GAP))


def ungapped_length(aligned_text: ColumnOrName) -> Column:
    """Return the length of an aligned string, excluding gaps and surrounding whitespace."""
    return stripped_length(remove_gaps(aligned_text))


def label_text(src: ColumnOrName) -> Column:
    """Convert the edition side to single-line plain text, without stripping whitespace."""
    return flatten_newlines(F.replace(remove_gaps(src), F.lit(HYPHEN), F.lit("-")))


def alignment_columns(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Return the alignment as an array of ``(src_char, dst_char)``, with whitespace as U+0020."""
    pairs = F.arrays_zip(
        split_chars(normalize_whitespace(src)), split_chars(normalize_whitespace(dst))
    )
    return pairs.cast("array<struct<src_char:string,dst_char:string>>")


def fix_hyphen(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Add the OCR's end-of-line hyphen to the label where the edition has the word unbroken."""
    hyphen_suffix = F.lit(f"{HYPHEN}\n")
    is_hyphenated = (
        F.endswith(dst, hyphen_suffix)
        & F.regexp_like(dst, F.lit(rf"[^-]{HYPHEN}\n\z"))
        & F.regexp_like(src, F.lit(r"[^-]--\z"))
    )
    return F.coalesce(
        F.when(is_hyphenated, F.regexp_replace(src, r"--\z", hyphen_suffix)), src
    )


def fix_case(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Use the OCR's capitalization where only the case differs and both neighbours match."""

    def apply_case_fixes(pairs: Column) -> Column:
        def matches_at(index: Column) -> Column:
            pair = F.get(pairs, index)
            return pair["src"] == pair["dst"]

        def select_char(pair: Column, index: Column) -> Column:
            src_char, dst_char = pair["src"], pair["dst"]
            only_case_differs = (src_char != dst_char) & (
                fold_case(src_char) == fold_case(dst_char)
            )
            neighbours_match = matches_at(index + 1) & (
                (index == 0) | matches_at(index - 1)
            )
            return F.when(only_case_differs & neighbours_match, dst_char).otherwise(
                src_char
            )

        return F.array_join(F.transform(pairs, select_char), "")

    zipped = F.arrays_zip(split_chars(src), split_chars(dst))
    # Wrap the pairs in a single-element array so they are evaluated once, not once per lookup.
    return F.get(
        F.transform(
            F.array(zipped.cast("array<struct<src:string,dst:string>>")),
            apply_case_fixes,
        ),
        0,
    )


def fix_long_s(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Restore the long s of early print where the OCR recognized one or misread it as ``f``."""

    def select_char(src_char: Column, dst_char: Column) -> Column:
        return F.when((src_char == "s") & dst_char.isin(LONG_S, "f"), LONG_S).otherwise(
            src_char
        )

    dst_without_last = F.left(dst, F.length(dst) - 1)
    return F.array_join(
        F.zip_with(split_chars(src), split_chars(dst_without_last), select_char), ""
    )


def match_rate(
    matches: ColumnOrName, dst_text: ColumnOrName, src_text: ColumnOrName
) -> Column:
    """Return the number of matching positions divided by the length of the longer text."""
    return F.try_divide(matches, F.greatest(F.length(dst_text), F.length(src_text)))


def max_gap(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Return the length of the longest run of gaps on either side."""
    gap_runs = F.regexp_extract_all(F.concat_ws(" ", src, dst), F.lit("-+"), 0)
    return F.coalesce(F.length(F.array_max(gap_runs)), F.lit(0))


def _max_match_length(pattern: str, *texts: ColumnOrName) -> Column:
    return F.greatest(*(F.length(F.regexp_extract(text, pattern, 1)) for text in texts))


def leading_gap(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Return the longer leading gap's length. A gap here suggests a misaligned label start."""
    return _max_match_length(r"\A\s*(-+)", src, dst)


def trailing_gap(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Return the longer trailing gap's length. A gap here suggests a misaligned label end."""
    return _max_match_length(r"(-++)\s*\z", src, dst)


def digit_match_rate(src: ColumnOrName, dst: ColumnOrName) -> Column:
    """Return the fraction of positions containing a digit that match, or 1 if there are none.

    Covers digits of any script, plus the superscript and circled digits used for footnotes.
    """
    non_decimal_digits = "".join(
        char for char in characters_where(str.isdigit) if not char.isdecimal()
    )
    digit_pattern = F.lit(rf"[\p{{Nd}}[\p{{No}}&&[{non_decimal_digits}]]]")

    def compare_digits(src_char: Column, dst_char: Column) -> Column:
        return F.when(
            F.regexp_like(F.concat(src_char, dst_char), digit_pattern),
            src_char == dst_char,
        )

    def fraction_true(flags: Column) -> Column:
        return F.size(F.array_remove(flags, False)) / F.size(flags)

    match_flags = F.array_compact(
        F.zip_with(split_chars(src), split_chars(dst), compare_digits)
    )
    has_digit = F.regexp_like(F.concat(src, dst), digit_pattern)
    return F.when(
        has_digit, F.get(F.transform(F.array(match_flags), fraction_true), 0)
    ).otherwise(1.0)
