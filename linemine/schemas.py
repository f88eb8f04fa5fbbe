"""Schemas of the tables passed between jobs.

Offsets are zero-based code point indices and spans are half-open. ``src`` is the edition side of
an alignment and ``dst`` the OCR side. User-defined line filters refer to the column names in
``LINE_SCHEMA``.
"""

FILE_SCHEMA = "path string, modificationTime timestamp, content binary"

EDITION_SCHEMA = "id string, text string"

EDITION_RECORD_SCHEMA = "path string, line_no bigint, record string"

TRANSCRIPTION_SCHEMA = "img string, lineID string, text string"

_LINE_IDS_FIELD = "lineIDs array<struct<start:int,length:int,id:string>>"

_PAGES_FIELD = (
    "pages array<struct<id:string,seq:int,width:int,height:int,"
    "regions:array<struct<start:int,length:int,coords:struct<x:int,y:int,w:int,h:int,b:int>>>>>"
)

OCR_DOC_SCHEMA = f"id string, text string, {_LINE_IDS_FIELD}, {_PAGES_FIELD}"

# Values of the ``ref`` column, which distinguishes OCR documents from editions in a corpus.
OCR_SIDE = 0
EDITION_SIDE = 1

CORPUS_SCHEMA = f"{OCR_DOC_SCHEMA}, ref int"

ALIGNMENT_SCHEMA = (
    f"id string, ref int, {_LINE_IDS_FIELD}, {_PAGES_FIELD}, "
    "lines array<struct<begin:int,text:string,"
    "wits:array<struct<id:string,matches:int,alg:string,alg2:string>>>>"
)

LINE_SCHEMA = (
    "id string, nlines int, begin int, dstText string, src string, matches int, "
    "srcAlg string, dstAlg string, dstLength int, img string, width int, height int, "
    "x int, y int, w int, h int, length int, srcOrig string, srcText string, matchRate double, "
    "maxGap int, leadGap int, tailGap int, digitMatch double, lineID string"
)

LINE_COLUMNS = tuple(field.split()[0] for field in LINE_SCHEMA.split(","))
