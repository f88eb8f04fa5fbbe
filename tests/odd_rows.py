"""Build a test collection with synthetic edge-case rows that are rare in real data."""

import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linemine.schemas import LINE_COLUMNS
from tests.support import (
    ALTO_NAMESPACE,
    make_alto_page,
    make_alto_xml,
    add_ocr_noise,
    random_text,
    make_scored_line,
    wrap_lines,
)

WORK_TEXT = random_text(1, 400)
HYPHEN = "\N{HYPHEN}"
NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BASE_TIMESTAMP = datetime(2024, 3, 20, tzinfo=UTC)


def _make_file_rows(*files: tuple) -> list[dict]:
    return [
        dict(
            path=path,
            modificationTime=BASE_TIMESTAMP
            + timedelta(seconds=seconds[0] if seconds else -1),
            content=content if isinstance(content, bytes) else content.encode(),
        )
        for path, content, *seconds in files
    ]


def make_png(width: int, height: int = 700) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I4sII", 13, b"IHDR", width, height)


def make_jpeg(
    width: int, height: int = 700, frame: int = 0xC0, before: bytes = b""
) -> bytes:
    return (
        b"\xff\xd8" + before + struct.pack(">BBHBHH", 0xFF, frame, 11, 8, height, width)
    )


def make_tiff(width: int, height: int = 700, order: str = "<") -> bytes:
    entries = struct.pack(f"{order}HHIH2xHHII", 256, 3, 1, width, 257, 4, 1, height)
    return (
        (b"II" if order == "<" else b"MM")
        + struct.pack(f"{order}HI4xH", 42, 12, 2)
        + entries
    )


def _make_page_images() -> list[dict]:
    thumbnail = b"\xff\xe1" + struct.pack(">H", len(make_jpeg(16)) + 2) + make_jpeg(16)
    return _make_file_rows(
        ("images/b/p.png", make_png(500), 5),
        ("images/b/p.JPG", make_jpeg(333, frame=0xC2, before=thumbnail + b"\xff")),
        ("images/b/q.png", make_jpeg(400)),
        ("images/c d+e/p.png", make_tiff(2000, order=">")),
        ("images/b/zero.png", make_png(0)),
        ("images/b/cut.tiff", make_tiff(9)[:-2]),
        ("images/b/none.png", b""),
        ("bare.png", make_tiff(333)),
        ("images/b/notes.png.txt", make_png(1)),
    )


def _make_alto_files() -> list[dict]:
    lines = wrap_lines(WORK_TEXT)
    words_xml = '<String CONTENT="a "/><String CONTENT=""/><HYP CONTENT="-"/>'
    words_xml += '<String CONTENT="b&#10;c"/>'
    bbox_word_xml = (
        '<String CONTENT="𐌰&amp;" HPOS="0.5" VPOS="1.5" WIDTH="-2.5" HEIGHT="2.51"/>'
    )
    nested_xml = make_alto_xml(
        '<!-- <Page/> --><Page/><Page PHYSICAL_IMG_NR="2.0"><ComposedBlock>'
        f'<TextLine ID="l1">{words_xml}</TextLine><TextLine ID="l1" WIDTH="7"/></ComposedBlock>'
        f'<TextLine>{bbox_word_xml}<o:String xmlns:o="other"/></TextLine></Page>',
        " ../p.png\n",
    )
    prefixed_xml = f"""<a:alto xmlns:a="{ALTO_NAMESPACE}"><a:sourceImageInformation><a:fileName>q.png
        </a:fileName></a:sourceImageInformation><a:Page><a:TextLine ID="l2"><String/>
        <a:String CONTENT="é"/></a:TextLine></a:Page></a:alto>"""
    return _make_file_rows(
        ("print/images/b/p.xml", make_alto_page(lines[:9])),
        (
            "gen1-print/images/b/p.xml",
            make_alto_page([add_ocr_noise(line, 0.05) for line in lines[1:9]]),
            0,
        ),
        ("gen2-print/images/b/p.xml", nested_xml, 9),
        ("print/images/b/q.xml", prefixed_xml.encode("utf-16")),
        ("gen1-print/images/b/q.xml", make_alto_xml("")),
        (
            "gen2-print/images/b/q.xml",
            f'<?xml version="1.0" encoding="latin1"?>{prefixed_xml}'.encode("latin1"),
        ),
        ("print/_old/.drafts/p.xml", make_alto_page(lines[20:24], "images/b/zero.png")),
        ("other/p.xml", make_alto_page(lines[30:33], "bare.png")),
        ("top.xml", make_alto_page(["no folder"])),
        ("print/images/b/none.xml", b""),
        ("print/images/b/_hidden.xml", b"<"),
        ("print/images/b/upper.XML", b"<"),
        ("print/images/c d+e/p.xml", make_alto_page(["cut"])[:-3]),
        (
            "print/bad/encoding.xml",
            '<?xml version="1.0" encoding="unheard-of"?><alto/>',
        ),
        ("print/bad/namespace.xml", "<alto/>"),
        (
            "print/bad/name.xml",
            f'<alto xmlns="{ALTO_NAMESPACE}"><fileName>p.png</fileName></alto>',
        ),
        (
            "print/bad/both.xml",
            make_alto_xml(
                '<Page WIDTH="x"/><Page><TextLine><String/></TextLine></Page>'
            ),
        ),
        ("print/bad/long.xml", make_alto_xml('<Page WIDTH="1234567890"/>')),
        ("print/bad/digits.xml", make_alto_xml('<Page HEIGHT="١٢"/>')),
        (
            "print/bad/box.xml",
            make_alto_xml(
                '<Page><TextLine><String CONTENT="" HPOS="1"/></TextLine></Page>'
            ),
        ),
    )


def _make_alto_reruns() -> list[dict]:
    page_path = "print/images/b/p.xml"
    return _make_file_rows(
        (page_path, make_alto_page(["z is less than an accent"]), 50),
        (page_path, make_alto_page(["é is greater by unsigned bytes"]), 50),
        (page_path, make_alto_page(["é is greater by unsigned bytes"]), 50),
        (page_path, b"<broken", 99),
        ("gen1-print/images/b/p.xml", make_alto_page(["older"]), -9),
        ("top.xml", make_alto_page(["no folder"])),
        ("print/images/b/none.xml", make_alto_page(["at last"]), -9),
        ("print/images/b/new.xml", b""),
    )


def _make_edition_files() -> list[dict]:
    markup = "######CORPUS#\n\n#META# a\r\n\n"
    markup += f"# items12 PageV01P2\x1cms١٢ e{ACUTE}, 𐌰-$ \n ~~PageV x"
    return _make_file_rows(
        ("texts/work.txt", f"# {WORK_TEXT}\n"),
        ("texts/_drafts/marked.MD", markup),
        ("texts/header", "#META# nothing else"),
        ("texts/bytes", b"\xef\xbb\xbf#META kept\xff\xe2\x82 #CORPUS#"),
        ("texts/.hidden", "x"),
        ("texts/empty", ""),
    )


def _make_edition_records() -> list[dict]:
    values = [
        '"a"',
        "53",
        '"53"',
        "1.0",
        "1e3",
        "-7",
        "9" * 45,
        "true",
        "null",
        '{"id":"x"}',
        '""',
    ]
    lines = [f'{{"id":{value},"text":"t"}}' for value in values]
    lines += [f'{{"id":"u","text":{value}}}' for value in reversed(values)]
    lines += [
        f'{{"id":"v","text":"t"}}{suffix}' for suffix in (" x", "]", ",{}", "{}", " \r")
    ]
    lines += [
        "",
        f" {NBSP}",
        "null",
        "5",
        "[{}]",
        "{}",
        "{'id':'a'}",
        '{"ID":"a"}',
        '{"x":NaN}',
    ]
    lines += [
        '{"id":"w","id":"\\u0077\\n","text":"\\ud800\\udf30"}',
        '{"id":"a\tb","text":""}',
    ]
    numbered_lines = list(enumerate(lines, 1))
    return [
        dict(path=path, line_no=2 * n, record=line)
        for path in "ba"
        for n, line in numbered_lines
    ]


def _make_editions() -> list[dict]:
    texts = dict(
        work=WORK_TEXT, copy=WORK_TEXT.upper(), nothing=None, blank="", tiny="abcdef"
    )
    texts["refrain"] = (
        f"{random_text(2, 9)} " * 30 + "." * 700 + "ΟΔΟΣ İSTANBUL 𐐀𐐁𐐂 well-known ²½"
    )
    return [dict(id=edition_id, text=text) for edition_id, text in texts.items()]


def _make_layout(lines: list[str], rng: random.Random) -> dict:
    """Generate line spans and pages with gaps, empty words, blank pages and words that cross lines."""
    spans = []
    pages = [dict(id="images/b/p.png", seq=0, width=1000, height=1400, regions=[])]
    offset = 0
    for line in lines:
        if rng.random() < 0.8:
            length = max(len(line) - rng.choice([0, 0, 2, 99]), 0)
            spans.append(
                dict(
                    start=offset,
                    length=length,
                    id=rng.choice(["l1", f"l{offset}", None]),
                )
            )
        for start in sorted(
            rng.choices(range(offset, offset + len(line)), k=rng.randint(0, 4))
        ):
            if rng.random() < 0.1:
                pages.append(pages[0] | dict(id=None, regions=rng.choice([None, []])))
                pages.append(pages[0] | dict(id=f"images/b/{start}.png", regions=[]))
            coords = {name: rng.randint(0, 99) for name in "xywhb"}
            pages[-1]["regions"].append(
                dict(start=start, length=rng.choice([0, 3, 9]), coords=coords)
            )
        offset += len(line)
    return dict(lineIDs=spans, pages=pages)


def _make_ocr_docs() -> list[dict]:
    rng = random.Random(3)
    lines = [f"{line}\n" for line in wrap_lines(WORK_TEXT)]
    lines_by_doc = {
        "noisy": [add_ocr_noise(line, 0.06, n) for n, line in enumerate(lines[:25])],
        "reversed": lines[20:10:-1] + ["\n", "12\n"],
        "unbroken": [add_ocr_noise(WORK_TEXT[500:1900], 0.03)],
        "refrain": [f"{random_text(2, 9)}\n"] * 6
        + ["οδοσ istanbul 𐐨𐐩𐐪 well-\nknown ²½"],
        "sparse": [WORK_TEXT[:12] + "," * 300 + WORK_TEXT[12:40]],
    }
    docs = [
        dict(id=doc_id, text="".join(doc_lines), **_make_layout(doc_lines, rng))
        for doc_id, doc_lines in lines_by_doc.items()
    ]
    truncated_docs = [
        docs[0] | dict(id=f"cut {text}", text=text) for text in (None, "", "abc def")
    ]
    return [
        *docs,
        *truncated_docs,
        dict(id="no layout", text=lines[3], lineIDs=None, pages=None),
    ]


def _make_alignments() -> list[dict]:
    rng = random.Random(4)

    def make_witness(text: str) -> dict:
        char_pairs = [
            (c, c) if rng.random() < 0.9 else rng.choice(noise_pairs) for c in text
        ]
        alg, alg2 = map("".join, zip(*char_pairs, *rng.choice(line_endings)))
        matches = sum(a == b or (a + b).isspace() for a, b in zip(alg, alg2))
        edition_id = rng.choice(["work", "work", "copy", "nothing", "unknown"])
        return dict(id=edition_id, matches=matches, alg=alg, alg2=alg2) | rng.choice(
            [{}] * 20 + invalid_overrides
        )

    noise_pairs = [
        "-a",
        "a-",
        "sS",
        "Sſ",
        "sf",
        "sſ",
        "éÉ",
        "11",
        "1٢",
        "²²",
        "a①",
        f"\n{NBSP}",
    ]
    line_endings = [[" \n"]] * 4 + [
        [f"-{HYPHEN}", "-\n"],
        ["--"],
        ["a-", f"{NBSP}\n"],
        ["sf"],
    ]
    invalid_overrides = [
        dict(id=None),
        dict(matches=None),
        dict(alg=None),
        dict(alg2="x"),
        dict(matches=0),
    ]
    documents = []
    for doc_index in range(30):
        texts = [
            f"{add_ocr_noise(line, 0.1, doc_index)}\n"
            for line in wrap_lines(WORK_TEXT, 1 + doc_index % 6)[:15]
        ]
        offsets = [len("".join(texts[:n])) for n in range(len(texts))]
        lines = [
            dict(
                begin=begin,
                text=text,
                wits=[make_witness(text[:-1]) for _ in range(rng.randint(0, 3))],
            )
            for begin, text in zip(offsets, texts)
        ]
        rng.choice(lines)["wits"] = None
        doc_id = f"{rng.choice(['print/b/', 'gen1-print/b/', ''])}{doc_index}.xml"
        documents.append(
            dict(
                id=doc_id,
                ref=0,
                shelfmark=None,
                lines=lines,
                **_make_layout(texts, rng),
            )
        )
    empty_overrides = [
        {column: value}
        for column in ("lines", "pages", "lineIDs")
        for value in (None, [])
    ]
    return [
        doc | override
        for doc, override in zip(documents, empty_overrides + [{}] * len(documents))
    ]


def _make_scored_lines() -> list[dict]:
    rng = random.Random(5)
    generations = ["print", "gen1-print", "gen2-print", "other"]
    pages = [
        "images/b/p",
        "images/b/q",
        "images/c d+e/p",
        "images/b/zero",
        "images/b/none",
        "bare",
    ]
    labels = [
        " ",
        "",
        f'<a>\t"b"{NBSP}&\r\né ',
        "𐌰 z",
        "\N{ARABIC LETTER ALEF FINAL FORM} z",
    ]
    labels += [f"{WORK_TEXT[:70]}- ", WORK_TEXT[60:200]]
    values_by_column = dict(
        begin=[0, 0, 4, 9],
        lineID=["l1", "l2", "l3", "absent"],
        src=["work", "copy", "nothing", "unknown"],
        srcText=labels,
        matchRate=[0.5, 0.6, 0.7, 0.9, 0.9, 1.0],
        maxGap=[0, 0, 2, 3, 4],
        x=[-50, 10, 110],
        y=[20, 30],
        w=[0, 150, 300, 300],
    )
    lines = []
    for _ in range(500):
        page = rng.choice(pages)
        sampled = {
            column: rng.choice(values) for column, values in values_by_column.items()
        }
        line = make_scored_line(
            id=f"{rng.choice(generations)}/{page}.xml", img=f"{page}.png", **sampled
        )
        line["dstText"] = line["dstAlg"] = line["dstText"].replace("a", "o")
        if rng.random() < 0.3:
            line[
                rng.choice(
                    [column for column in LINE_COLUMNS if column not in ("id", "begin")]
                )
            ] = None
        lines += [line] * rng.choice([1, 1, 2])
    lines += [
        make_scored_line(img=img)
        for img in ("/etc/p.png", "a/../p.png", "a/..", "_a/..b.png")
    ]
    lines += [
        make_scored_line(id=doc_id, img=f"{n}.png")
        for n, doc_id in enumerate(["print", "print/", "top.xml"])
    ]
    return [
        *lines,
        make_scored_line(
            id="gen2-print/images/b/q.xml", img="images/b/q.png", height=7
        ),
    ]


def _make_transcriptions() -> list[dict]:
    texts = [None, "", " ", "typed once", "typed\u00a0 once "]
    return [
        dict(img="images/b/p.png", lineID=f"l{n % 3}", text=t)
        for n, t in enumerate(texts)
    ]


EDGE_CASE_BUILDERS = {
    "page_images": _make_page_images,
    "alto_files": _make_alto_files,
    "alto_reruns": _make_alto_reruns,
    "edition_files": _make_edition_files,
    "edition_records": _make_edition_records,
    "editions": _make_editions,
    "ocr_docs": _make_ocr_docs,
    "alignments": _make_alignments,
    "scored_lines": _make_scored_lines,
    "proofread_docs": _make_ocr_docs,
    "transcriptions": _make_transcriptions,
}


def write_collection(source: Path, target: Path) -> None:
    """Copy a collection, writing each table as a directory of two files: source rows and edge cases."""
    for name, make_rows in EDGE_CASE_BUILDERS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "given.parquet")
        pq.write_table(
            pa.Table.from_pylist(make_rows(), source_table.schema),
            table_dir / "odd.parquet",
        )
