"""SQL expression builders for offset lookups within a single document.

A file may contain a whole volume. Scanning its words or text once per line would take quadratic
time, and joining every word to its line would shuffle most of the data. These expressions avoid
both. They are SQL strings because they are used in the bodies of nested lambdas.
"""

_BLOCK = 256


def let(body: str, **bindings: str) -> str:
    """Bind each name to its value in ``body``, in order, evaluating each value exactly once.

    A column cannot guarantee this: the optimizer may inline it into every lambda that uses it.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def count_less_than(values: str, limit: str) -> str:
    """Count the elements of the ascending array ``values`` below ``limit``, by binary search."""
    bits = f"sequence(int(log2(greatest(size({values}), 1) + 0.5)), 0)"
    next_count = "_count + shiftleft(1, _bit)"
    step = f"if(get({values}, {next_count} - 1) < {limit}, {next_count}, _count)"
    return f"aggregate({bits}, 0, (_count, _bit) -> {step})"


def span_index(spans: str, starts: str, offset: str) -> str:
    """Find the index of the ``(start, length)`` entry in ``spans`` containing ``offset``, or null.

    ``starts`` is ``spans.start``, computed once per document.
    """
    candidate_index = f"{count_less_than(starts, f'{offset} + 1L')} - 1"
    contains_offset = (
        f"bigint({offset}) - get({starts}, _index) < get({spans}, _index).length"
    )
    return f"get(filter(array({candidate_index}), _index -> {contains_offset}), 0)"


def split_into_blocks(text: str, size: int = _BLOCK) -> str:
    """Split the text into an array of fixed-size blocks. The last one may be shorter."""
    return f"regexp_extract_all({text}, '(?s).{{1,{size}}}', 0)"


def substring_from_blocks(blocks: str, start: str, length: str) -> str:
    """Extract a span from ``split_into_blocks`` output; ``substring`` would scan from the start."""
    offset_in_block = f"{start} % {_BLOCK}"
    num_blocks = (
        f"int((bigint({offset_in_block}) + greatest({length}, 0)) div {_BLOCK}) + 1"
    )
    covering_blocks = (
        f"slice({blocks}, int(greatest({start}, 0) div {_BLOCK}) + 1, {num_blocks})"
    )
    return (
        f"substring(array_join({covering_blocks}, ''), {offset_in_block} + 1, {length})"
    )


def find_char_offsets(text: str, condition: str) -> str:
    """Find the offsets of characters that satisfy ``condition``, a predicate on ``_char``."""
    nullable_offsets = (
        f"transform(split({text}, ''), (_char, _at) -> if({condition}, _at, null))"
    )
    return f"array_compact({nullable_offsets})"


def prefix_sums(values: str) -> str:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""
    bits = f"sequence(0, int(log2(greatest(size({values}), 1))))"
    next_sum = "_sum + coalesce(get(_sums, _at - shiftleft(1, _bit)), 0)"
    return f"aggregate({bits}, {values}, (_sums, _bit) -> transform(_sums, (_sum, _at) -> {next_sum}))"
