"""Brute-force reference implementations of non-SQL logic, sharing no code with the library."""

import json
import re
import struct
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, partial
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.support import table

BOX_ATTRIBUTES = ("HPOS", "VPOS", "WIDTH", "HEIGHT")
PAGE_ATTRIBUTES = ("PHYSICAL_IMG_NR", "WIDTH", "HEIGHT")


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_visible(path: str) -> bool:
    return not path.split("/")[-1].startswith((".", "_"))


def is_good(line: dict) -> bool:
    if None in (line["matchRate"], line["maxGap"], line["length"]):
        return False
    is_complete = (
        line["leadGap"] == 0
        and line["tailGap"] == 0
        and line["length"] == line["dstLength"]
    )
    return is_complete and line["matchRate"] > 0.5 and line["maxGap"] < 4


def normalize_label(label: str) -> str:
    return " ".join(unicodedata.normalize("NFD", label).split())


def clean_editions(collection: str) -> dict[str, str]:
    editions = {}
    for file in table(collection, "edition_files"):
        is_sidecar = file["path"].endswith((".yml", ".md"))
        if file["content"] and is_visible(file["path"]) and not is_sidecar:
            text = re.sub(
                r"(?m)^#META[^\n]*\n*", "", file["content"].decode(errors="replace")
            )
            text = re.sub(r"PageV\S+|ms\d+", "", re.sub(r"#+CORPUS#\n*", "", text))
            text = "".join(
                {"M": "", "P": " "}.get(unicodedata.category(c)[0], c) for c in text
            )
            editions[file["path"]] = re.sub(" +", " ", re.sub(" *\n *", "\n", text))
    return editions


def validate_edition_records(collection: str):
    def reject_constant(constant):
        raise ValueError(constant)

    seen_ids = set()
    for row in sorted(
        table(collection, "edition_records"), key=lambda r: (r["path"], r["line_no"])
    ):
        if not row["record"].strip():
            continue
        try:
            record = json.loads(row["record"], parse_constant=reject_constant)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            yield row["path"], row["line_no"], None, None, "malformed"
            continue
        record_id = str(record["id"]) if type(record.get("id")) in (str, int) else None
        text = record["text"] if type(record.get("text")) is str else None
        status = "no_id" if record_id is None else "no_text" if text is None else "ok"
        if status == "ok":
            status = "repeated_id" if record_id in seen_ids else "ok"
            seen_ids.add(record_id)
        yield row["path"], row["line_no"], record_id, text, status


def get_attribute(element, name: str) -> str | None:
    return element.getAttribute(name) if element.hasAttribute(name) else None


@cache
def read_alto(content: bytes) -> dict:
    """Parse an ALTO file and return its ``status``, plus document fields and line elements if valid."""
    if not content:
        return dict(status="empty")
    try:
        root = minidom.parseString(content).documentElement
    except (ExpatError, LookupError):
        return dict(status="malformed")
    if not (root.namespaceURI or "").endswith("/alto/ns-v4#"):
        return dict(status="namespace")

    def find_all(parents, tag):
        return [
            e
            for parent in parents
            for e in parent.getElementsByTagNameNS(root.namespaceURI, tag)
        ]

    file_names = find_all(find_all([root], "sourceImageInformation"), "fileName")
    pages = find_all([root], "Page")
    words = find_all(find_all(pages, "TextLine"), "String")
    numbers = [
        w.getAttribute(name)
        for w in words
        if w.hasAttribute("HPOS")
        for name in BOX_ATTRIBUTES
    ]
    numbers += [
        p.getAttribute(name)
        for p in pages
        for name in PAGE_ATTRIBUTES
        if p.hasAttribute(name)
    ]
    if not file_names:
        return dict(status="no_file_name")
    if not all(word.hasAttribute("CONTENT") for word in words):
        return dict(status="no_content")
    if not all(
        re.fullmatch(r"-?\d{1,9}(\.\d+)?", number, re.ASCII) for number in numbers
    ):
        return dict(status="bad_number")

    image = "".join(
        n.data for n in file_names[0].childNodes if n.nodeType == n.TEXT_NODE
    ).strip()
    doc = dict(status="ok", image=image, text="", lineIDs=[], pages=[], counts=[])
    for page in pages:
        regions, lines = [], find_all([page], "TextLine")
        for line in lines:
            begin = len(doc["text"])
            for word in find_all([line], "String"):
                doc["text"] += " " * bool(re.match(r"\S", doc["text"][-1:]))
                if word.hasAttribute("HPOS"):
                    box = [
                        round(Fraction(word.getAttribute(name)))
                        for name in (*BOX_ATTRIBUTES, "HEIGHT")
                    ]
                    regions.append(
                        (len(doc["text"]), len(word.getAttribute("CONTENT")), box)
                    )
                doc["text"] += word.getAttribute("CONTENT")
            doc["text"] += "\n"
            doc["lineIDs"].append(
                (begin, len(doc["text"]) - begin, get_attribute(line, "ID"))
            )
        doc["pages"].append(
            (
                image,
                *(
                    round(Fraction(get_attribute(page, n) or 0))
                    for n in PAGE_ATTRIBUTES
                ),
                regions,
            )
        )
        doc["counts"].append((len(lines), len(find_all(lines, "String")), len(regions)))
    return doc | dict(elements=find_all([root], "TextLine"))


def parse_xml_files(collection: str, table_name: str = "alto_files") -> list[dict]:
    files = (
        f
        for f in table(collection, table_name)
        if f["path"].endswith(".xml") and is_visible(f["path"])
    )
    return [file | read_alto(file["content"]) for file in files]


def documents(collection: str, *table_names: str) -> dict[str, dict]:
    """Return the latest valid version of each path across the given tables."""
    files = [
        f
        for name in table_names or ["alto_files"]
        for f in parse_xml_files(collection, name)
    ]
    files.sort(key=lambda file: (file["modificationTime"], file["content"]))
    return {file["path"]: file for file in files if file["status"] == "ok"}


def parse_image_size(data: bytes) -> tuple:
    try:
        if data.startswith(b"\x89PNG\r\n\x1a\n"):
            return "png", *struct.unpack_from(">II", data, 16)
        if data.startswith(b"\xff\xd8"):
            offset = 2
            while data[offset + 1] not in (0xC0, 0xC1, 0xC2):
                offset += (
                    1
                    if data[offset + 1] == 0xFF
                    else 2 + struct.unpack_from(">H", data, offset + 2)[0]
                )
            return "jpeg", *reversed(struct.unpack_from(">HH", data, offset + 5))
        byte_order = {b"II*\x00": "<", b"MM\x00*": ">"}[data[:4]]
        offset, tags = struct.unpack_from(byte_order + "I", data, 4)[0] + 2, {}
        while not {256, 257} <= set(tags):
            tag, field_type = struct.unpack_from(byte_order + "HH", data, offset)
            tags[tag] = struct.unpack_from(
                byte_order + ("H" if field_type == 3 else "I"), data, offset + 8
            )[0]
            offset += 12
        return "tiff", tags[256], tags[257]
    except (LookupError, struct.error):
        return None, None, None


def get_image_sizes(collection: str) -> dict[str, tuple]:
    files = table(collection, "page_images")
    images = (f for f in files if f["path"].lower().endswith((".png", ".jpg", ".tiff")))
    return {image["path"]: parse_image_size(image["content"]) for image in images}


def edit_distance(line: str, text: str, anywhere: bool = False) -> int:
    """Compute Levenshtein distance row by row; ``anywhere`` uses the closest substring of ``text``."""
    code_points = np.array([ord(c) for c in text], np.int32)
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    row = offsets * (not anywhere)
    for character in line:
        costs = row + 1
        costs[1:] = np.minimum(costs[1:], row[:-1] + (code_points != ord(character)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row.min() if anywhere else row[-1])


def replace_whitespace(text: str) -> str:
    return re.sub(r"\s", " ", text)


def escape_hyphens(text: str) -> str:
    return text.replace("-", "\N{HYPHEN}")


def check_alignment(alg: str, alg2: str, matches: int | None = None) -> tuple[str, str]:
    """Assert that an alignment is valid and return both texts with gaps removed."""
    columns = list(zip(replace_whitespace(alg), replace_whitespace(alg2), strict=True))
    assert ("-", "-") not in columns
    assert matches is None or matches == sum(a == b for a, b in columns)
    return alg.replace("-", ""), alg2.replace("-", "")


def texts(collection: str) -> tuple[dict[str, str], dict[str, str]]:
    return tuple(
        {row["id"]: row["text"] or "" for row in table(collection, name)}
        for name in ("editions", "ocr_docs")
    )


def grams(text: str, n: int = 7) -> list[tuple[str, int, int]]:
    """Return each lowercase alphanumeric character n-gram with its start and end offsets."""
    offsets = [i for i, c in enumerate(text) if unicodedata.category(c)[0] in "LN"]
    normalized = "".join(text[i].lower()[0] for i in offsets)
    return [
        (normalized[k : k + n], offsets[k], offsets[k + n - 1] + 1)
        for k in range(len(offsets) - n + 1)
    ]


def word_grams(text: str, n: int = 7) -> list[tuple[str, int, int]]:
    """Return the n-grams that start at a word boundary, ignoring combining marks."""
    starts, in_word = set(), False
    for offset, character in enumerate(text):
        if not in_word:
            starts.add(offset)
        if (category := unicodedata.category(character)[0]) != "M":
            in_word = category in "LN"
    return [gram for gram in grams(text, n) if gram[1] in starts]


def gram_set(text: str, n: int = 7) -> set[str]:
    return {gram for gram, _, _ in grams(text, n)}


def document_frequencies(editions: dict, pages: dict, n: int = 7) -> Counter:
    return Counter(
        g for text in [*editions.values(), *pages.values()] for g in gram_set(text, n)
    )


def passages(
    editions: dict, pages: dict, n=7, min_shared=5, max_docs=100, link=100
) -> list[tuple]:
    """Find the shared passages of every (edition, page) pair."""
    rare_grams = {
        g
        for g, count in document_frequencies(editions, pages, n).items()
        if count <= max_docs
    }
    return _chain_seeds(
        editions,
        pages,
        partial(grams, n=n),
        rare_grams,
        lambda *_: True,
        min_shared,
        link,
    )


def find_parallel_passages(
    texts: dict, is_pair, n=7, min_shared=5, max_docs=100, link=100
) -> list[tuple]:
    """Find passages shared by distinct texts that satisfy ``is_pair``, using word-initial n-grams."""
    doc_freq = Counter(
        g for text in texts.values() for g in {g[0] for g in word_grams(text, n)}
    )
    rare_grams = {g for g, count in doc_freq.items() if count <= max_docs}
    tokenize = partial(word_grams, n=n)
    pairs = {(a, b) for a in texts for b in texts if a != b and is_pair(a, b)}
    return _chain_seeds(
        texts,
        texts,
        tokenize,
        rare_grams,
        lambda *pair: pair in pairs,
        min_shared,
        link,
    )


def _chain_seeds(
    editions: dict, pages: dict, tokenize, rare_grams: set, is_pair, min_shared, link
) -> list[tuple]:
    """Enumerate all seed matches and cluster them into passages by breadth-first search."""
    occurrences = (
        (src, *gram) for src, text in editions.items() for gram in tokenize(text)
    )
    index = group_rows((o for o in occurrences if o[1] in rare_grams), lambda o: o[1])
    results = []
    for dst, text in pages.items():
        matches = (
            (*o, start, end)
            for gram, start, end in tokenize(text)
            for o in index.get(gram, [])
        )
        candidates = (seed for seed in matches if is_pair(seed[0], dst))
        for src, seeds in group_rows(candidates, lambda seed: seed[0]).items():
            src_start, src_end, dst_start, dst_end = np.array(
                [seed[2:] for seed in seeds]
            ).T
            unvisited = np.ones(len(seeds), bool)
            while unvisited.any():
                members = [unvisited.argmax()]
                unvisited[members] = False
                for k in members:
                    neighbors = (
                        unvisited
                        & (abs(src_start - src_start[k]) <= link)
                        & (abs(dst_start - dst_start[k]) <= link)
                    )
                    members += list(np.flatnonzero(neighbors))
                    unvisited &= ~neighbors
                if len({seeds[k][1] for k in members}) >= min_shared:
                    begin = text.rfind("\n", 0, dst_start[members].min()) + 1
                    end = text.find("\n", dst_end[members].max()) + 1 or len(text)
                    src_span = int(src_start[members].min()), int(
                        src_end[members].max()
                    )
                    results.append((src, dst, *src_span, begin, end, len(members)))
    return results


@cache
def collection_passages(collection: str) -> list[tuple]:
    return passages(*texts(collection))


def lines_by_offset(text: str) -> dict[int, str]:
    return {match.start(): match[0] for match in re.finditer(r"[^\n]*\n|[^\n]+", text)}
