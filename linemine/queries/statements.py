"""Plain DuckDB statements of what the queries return, against which the tests compare them.

Each file in ``sql`` is one statement over the collection's tables. ``$name`` stands for the result
of another file, and ``$NAME`` for one of the constants below.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER_PATTERN = re.compile(r"\$([A-Za-z_]+)")

_WHITESPACE_CODE_POINTS = [
    *(*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680),
    *(*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_SQL_CONSTANTS = {
    "GOOD": """(matchRate > 0.5 AND leadGap = 0 AND tailGap = 0 AND maxGap < 4
        AND length = dstLength)""",
    "COMPLETE": "(img || width || height || x || y || w || h || srcText IS NOT NULL)",
    "WRITABLE": """(count(DISTINCT (width, height)) OVER (PARTITION BY path) = 1
        AND img[1] <> '/' AND NOT list_contains(string_split(img, '/'), '..'))""",
    "SEQ": '(row_number() OVER (PARTITION BY path ORDER BY "begin", x, y, w, h))::INT',
    "WHITE_SPACE": f"({' || '.join(f'chr({code})' for code in _WHITESPACE_CODE_POINTS)})",
    "GENERATIONS": "['print', 'gen1-print', 'gen2-print']",
}


def resolve_dependencies(sql: str) -> str:
    """A statement with its constants filled in and the results it uses defined before it."""
    defined: dict[str, str] = {}

    def resolve(found: re.Match) -> str:
        name = found[1]
        if name in _SQL_CONSTANTS:
            return _SQL_CONSTANTS[name]
        if name not in defined:
            defined[name] = _PLACEHOLDER_PATTERN.sub(resolve, _read_sql_file(name))
        return name

    body = _PLACEHOLDER_PATTERN.sub(resolve, sql)
    steps = ",\n".join(f"{name} AS (\n{text})" for name, text in defined.items())
    return f"WITH {steps}\nSELECT * FROM (\n{body})" if defined else body


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_statement(name: str) -> str:
    """The complete statement of a file in ``sql``."""
    return resolve_dependencies(_read_sql_file(name))
