"""Replace the text of an ALTO file while preserving everything else.

The file is rewritten with a streaming parser, because a round trip through an element tree would
lose namespace prefixes and comments.
"""

import re
from collections.abc import Mapping
from xml.parsers import expat

from linemine.functions.text import XML_ESCAPES

BOX_ATTRIBUTES = ("HPOS", "VPOS", "WIDTH", "HEIGHT")

_SPECIAL_IN_TEXT = re.compile("[&<>\r]")
_SPECIAL_IN_ATTRIBUTE = re.compile(f"[{''.join(XML_ESCAPES)}]")


def _escape_xml(text: str, pattern: re.Pattern) -> str:
    return pattern.sub(lambda match: XML_ESCAPES[match[0]], text)


def _format_start_tag(name: str, attributes: Mapping[str, str]) -> str:
    pairs = (
        f' {key}="{_escape_xml(value, _SPECIAL_IN_ATTRIBUTE)}"'
        for key, value in attributes.items()
    )
    return f"<{name}{''.join(pairs)}"


class _Element:
    """An open XML element. ``kind`` is its local name if it is in the root's namespace."""

    __slots__ = ("kind", "namespaces", "opened_at", "new_word")

    def __init__(self, kind: str | None, namespaces: dict[str, str], opened_at: int):
        self.kind = kind
        self.namespaces = namespaces
        self.opened_at = opened_at
        self.new_word = ""


class _AltoRewriter:
    def __init__(self, namespace: str, image: str, labels: Mapping[str, str]):
        self.namespace = namespace
        self.image = image
        self.labels = labels
        self.out = ['<?xml version="1.0" encoding="UTF-8"?>\n']
        self.open = [_Element(None, {}, 0)]
        self.dropping = 0
        self.written = self.cleared = 0

    def copy(self, markup: str) -> None:
        if not self.dropping:
            self.out.append(markup)

    def text(self, text: str) -> None:
        if self.open[-1].kind != "fileName":
            self.copy(_escape_xml(text, _SPECIAL_IN_TEXT))

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if self.dropping:
            self.dropping += 1
            return
        parent = self.open[-1]
        declared = {
            key[6:]: uri for key, uri in attributes.items() if key[:5] == "xmlns"
        }
        namespaces = parent.namespaces | declared if declared else parent.namespaces
        prefix, colon, local_name = name.rpartition(":")
        kind = local_name if namespaces.get(prefix) == self.namespace else None
        if parent.kind == "TextLine" and kind in ("String", "SP"):
            self.out.append(parent.new_word)
            parent.new_word, self.dropping = "", 1
            return

        self.out += [_format_start_tag(name, attributes), ">"]
        element = _Element(kind, namespaces, len(self.out))
        self.open.append(element)
        if kind == "TextLine":
            element.new_word = self.word_for(attributes, f"{prefix}{colon}String")
        elif (
            kind == "fileName"
            and parent.kind == "sourceImageInformation"
            and self.image
        ):
            self.out.append(_escape_xml(self.image, _SPECIAL_IN_TEXT))
            self.image = ""
        elif kind == "fileName":
            element.kind = None

    def end(self, name: str) -> None:
        if self.dropping:
            self.dropping -= 1
            return
        element = self.open.pop()
        if element.new_word or len(self.out) > element.opened_at:
            self.out.append(f"{element.new_word}</{name}>")
        else:
            self.out[-1] = "/>"

    def word_for(self, line_attributes: dict[str, str], tag_name: str) -> str:
        label = self.labels.get(line_attributes.get("ID"))
        if label is None:
            self.cleared += 1
            return ""
        self.written += 1
        box = {
            key: line_attributes[key]
            for key in BOX_ATTRIBUTES
            if key in line_attributes
        }
        return _format_start_tag(tag_name, {"CONTENT": label, **box}) + "/>"


def relabel(
    source: bytes | str, namespace: str, image: str, labels: Mapping[str, str]
) -> tuple[bytes, int, int]:
    """Return the UTF-8 file with a new image name, and the counts of labelled and cleared lines.

    All existing words are removed. A line whose ID is in ``labels`` gets that label as its only word.
    """
    rewriter = _AltoRewriter(namespace, image, labels)
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = rewriter.start
    parser.EndElementHandler = rewriter.end
    parser.CharacterDataHandler = rewriter.text
    parser.CommentHandler = lambda text: rewriter.copy(f"<!--{text}-->")
    parser.ProcessingInstructionHandler = lambda target, data: rewriter.copy(
        f"<?{target} {data}?>"
    )
    parser.Parse(source, True)
    return "".join([*rewriter.out, "\n"]).encode(), rewriter.written, rewriter.cleared
