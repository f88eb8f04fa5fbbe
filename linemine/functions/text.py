"""Unicode-aware string expressions.

Whitespace means Unicode White_Space plus U+001C to U+001F, as in ``str.isspace``. Spark's ``trim``
and ``\\s`` handle only ASCII, so they miss the no-break spaces that are common in OCR output.
"""

import unicodedata
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters, escaped for use in a regex character class.
SPACE_CLASS = "".join(f"\\u{ord(space):04x}" for space in WHITE_SPACE)

# Characters that are illegal in XML 1.0, even when escaped.
_XML_ILLEGAL_WHITESPACE = r"[\x0b\x0c\x1c-\x1f]"
_XML_ILLEGAL_CHARS = r"[\x00-\x08\x0e-\x1b\ufffe\uffff]"

# Escapes that preserve text in element content and in double-quoted attributes.
XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


@cache
def characters_where(predicate: Callable[[str], bool]) -> str:
    """Return matching characters from Unicode planes 0-1, which hold all cased letters and digits."""
    return "".join(filter(predicate, map(chr, range(0x20000))))


def _changes_when_lowercased(character: str) -> bool:
    return character.lower() != character


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def stripped_length(text: ColumnOrName) -> Column:
    return F.length(strip(text))


def flatten_newlines(text: ColumnOrName) -> Column:
    """Replace newlines with spaces, since an edition's line breaks differ from the page's."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Replace each whitespace character with U+0020, preserving the length."""
    return F.regexp_replace(text, f"[{SPACE_CLASS}&&[^ ]]", " ")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single U+0020 and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{SPACE_CLASS}]+", " "))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase each character independently.

    Unlike ``lower``, this is context-free and never changes the length, so offsets stay valid.
    """
    uppercase_chars = characters_where(_changes_when_lowercased)
    return F.translate(
        text,
        uppercase_chars,
        "".join(character.lower()[0] for character in uppercase_chars),
    )


def split_chars(text: ColumnOrName) -> Column:
    """Split text into an array of code points. An empty string gives an empty array."""
    return F.array_remove(F.split(text, ""), "")


def normalize_unicode(text: ColumnOrName, form: str = "NFD") -> Column:
    """Apply Unicode normalization with a UDF, since Spark has no built-in for it."""

    @F.arrow_udf("string")
    def normalized(texts: pa.Array) -> pa.Array:
        values = [
            value and unicodedata.normalize(form, value) for value in texts.to_pylist()
        ]
        return pa.array(values, pa.string())

    return normalized(text)


def sanitize_xml_text(text: ColumnOrName) -> Column:
    """Replace control characters that are illegal in XML with a space or U+FFFD."""
    whitespace_replaced = F.regexp_replace(text, _XML_ILLEGAL_WHITESPACE, " ")
    return F.regexp_replace(whitespace_replaced, _XML_ILLEGAL_CHARS, "\ufffd")


def xml_escape(text: ColumnOrName) -> Column:
    """Sanitize and escape text for use in XML."""
    escaped = sanitize_xml_text(text)
    for character, replacement in XML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(replacement))
    return escaped
