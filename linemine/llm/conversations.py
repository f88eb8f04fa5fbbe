"""Repair conversations so that user and assistant turns alternate after an optional system prompt.

Spark sorts the turns, detects faults and applies the edits. The minimum-cost edit search receives
only a one-character code per turn, never the text.

Long conversations are split into *segments*. The minimum-cost paths through a segment, for every
pair of states, form one step of a higher-level search over segments, and this repeats recursively.
The chosen boundary states are then propagated back down, so no task processes more than one
segment at a time and the result is still globally optimal.
"""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.rowwise import make_row_udf
from linemine.llm.edit_search import (
    CLOSING,
    END,
    TRANSITIONS,
    FOREIGN,
    START,
    UNUSABLE,
    EditCosts,
    compose_steps,
    find_min_cost_path,
)
from linemine.llm.texts import valid_utf8_text
from linemine.operators.groups import with_global_row_number, with_running_totals
from linemine.operators.joins import lookup
from linemine.session import repartition_fixed

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_STEP_SCHEMA = "array<array<struct<audit:string,cost:long,after:int>>>"
_PLAN_SCHEMA = "cost long, audit string, sources array<struct<index:int,role:string>>"
_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_PLAN_CACHE_SIZE = 1 << 14


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""
    is_duplicate_sql = "exists(slice(turns, 1, at), other -> (other.role, other.text) = (own.role, own.text))"
    sorted_turns = F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    return (
        repartition_fixed(turns, "key")
        .groupBy("key")
        .agg(sorted_turns)
        .selectExpr(
            "key",
            "0L AS segment",
            "1L AS segments",
            "turns",
            f"transform(turns, (own, at) -> {is_duplicate_sql}) AS repeats",
            "cast(NULL AS struct<turn:long,role:string>) AS before",
        )
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments of at most ``segment_turns`` turns.

    The ``before`` column holds the number and role of the turn that precedes each segment.
    """
    numbered = with_global_row_number(turns, ["key", "turn", "role", "text"])
    text_hash = F.sha2("text", 256)
    first_seen = numbered.groupBy("key", "role", text_hash).agg(
        F.min("position").alias("position")
    )
    starts = numbered.groupBy("key").agg(F.min("position").alias("start"))
    segmented = (
        lookup(numbered, starts, "key")
        .join(
            first_seen.selectExpr("position", "true AS is_new").hint("merge"),
            "position",
            "left",
        )
        .selectExpr("*", f"(position - start) div {segment_turns} AS segment")
    )
    previous_turns = segmented.filter(
        f"(position - start + 1) % {segment_turns} = 0"
    ).selectExpr("key", "segment + 1 AS segment", "struct(turn, role) AS before")
    entry_sql = (
        "struct(position, struct(turn, role, text) AS own, is_new IS NULL AS repeats)"
    )
    grouped = segmented.groupBy(
        "key", "segment", F.expr(f"(size - 1) div {segment_turns} + 1 segments")
    )
    return (
        grouped.agg(F.expr(f"sort_array(collect_list({entry_sql})) AS entries"))
        .selectExpr(
            "key", "segment", "segments", "entries.own AS turns", "entries.repeats"
        )
        .join(previous_turns.hint("merge"), ["key", "segment"], "left")
    )


def _detect_faults(segments: DataFrame) -> DataFrame:
    """Add ``faults``, each turn's first fault, and ``kinds``, the step codes for the edit search."""
    fault_sql = f"""CASE WHEN coalesce(rtrim({_WHITESPACE_SQL}, own.text), '') = '' THEN 'blank'
        WHEN repeats[at] THEN 'duplicate'
        WHEN right(rtrim({_WHITESPACE_SQL}, own.text), 1) NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_code_sql = (
        f"if(left(own.role, 1) IN ('s', 'u', 'a'), left(own.role, 1), '{FOREIGN}')"
    )
    kind_sql = f"""CASE WHEN fault IS NULL THEN {role_code_sql} WHEN fault = 'truncated' THEN upper({role_code_sql})
        ELSE '{UNUSABLE}' END"""
    kinds_sql = f"array_join(zip_with(turns, faults, (own, fault) -> {kind_sql}), '')"
    return segments.selectExpr(
        "*", f"transform(turns, (own, at) -> {fault_sql}) AS faults"
    ).selectExpr(
        "*", f"{kinds_sql} || if(segment + 1 = segments, '{CLOSING}', '') AS kinds"
    )


def _steps_to_tuples(steps: list) -> list:
    return [
        [[tuple(move.values()) for move in moves] for moves in step] for step in steps
    ]


def _merge(steps: list) -> list:
    return compose_steps(_steps_to_tuples(steps))


def _states_on_the_way(steps: list, entry: int, goal: int) -> tuple:
    return find_min_cost_path(_steps_to_tuples(steps), entry, goal)[2]


def _with_terminal_states(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{START} AS entry", f"{END} AS goal")


def _find_boundary_states(steps: DataFrame, group_size: int) -> DataFrame:
    """Return the ``entry`` and ``goal`` states of each ``step`` in the minimum-cost repair."""
    groups = steps.selectExpr(
        "key",
        f"segment div {group_size} AS segment",
        f"(segments - 1) div {group_size} + 1 AS segments",
        "struct(segment, step) AS part",
    )
    groups = repartition_fixed(groups, "key", "segment").groupBy(
        "key", "segment", "segments"
    )
    groups = groups.agg(F.expr("sort_array(collect_list(part)).step AS steps"))
    groups = storage.materialize(groups, "runs")
    resolved = _with_terminal_states(groups.filter("segments = 1"))
    unresolved = groups.filter("segments > 1")
    if not unresolved.isEmpty():
        parent_states = _find_boundary_states(
            unresolved.withColumn("step", make_row_udf(_merge, _STEP_SCHEMA)("steps")),
            group_size,
        )
        resolved = resolved.unionByName(
            unresolved.join(parent_states.hint("merge"), ["key", "segment"])
        )
    states = make_row_udf(_states_on_the_way, "array<int>")("steps", "entry", "goal")
    return (
        resolved.withColumn("states", states)
        .selectExpr(
            "key", "segment", "states", "explode(sequence(0, size(steps) - 1)) AS at"
        )
        .selectExpr(
            "key",
            f"segment * {group_size} + at segment",
            "states[at] entry",
            "states[at + 1] goal",
        )
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    steps_by_kind, cached_planner = costs.steps(), []

    def compute_plan(kinds: str, state: int, goal: int) -> tuple:
        cost, audit, _ = find_min_cost_path(
            [steps_by_kind[kind] for kind in kinds], state, goal
        )
        sources, index = [], 0
        for edit in audit:
            if edit != "D":
                role_prefix = kinds[index].lower() if edit == "K" else ""
                role = next(
                    role for role in TRANSITIONS[state] if role.startswith(role_prefix)
                )
                sources.append(
                    (None if edit == "I" else index, None if edit == "K" else role)
                )
                state = TRANSITIONS[state][role]
            index += edit != "I"
        return cost, audit, sources

    def get_plan(kinds: str, entry: int, goal: int) -> tuple:
        # Most conversations share a few turn patterns, so cache the plans. The cache cannot be
        # serialized, so each task creates its own lazily.
        if not cached_planner:
            cached_planner.append(lru_cache(_PLAN_CACHE_SIZE)(compute_plan))
        return cached_planner[0](kinds, entry, goal)

    def lag_sql(field: str) -> str:
        return f"if(at = 0, before.{field}, get(turns, at - 1).{field})"

    turn_delta_sql = f"greatest(try_subtract(own.turn, {lag_sql('turn')}), 1)"
    gaps_sql = f"transform(turns, (own, at) -> {turn_delta_sql} - 1)"
    is_illegal_sql = f"""(at > 0 OR segment > 0) AND
        (left({lag_sql('role')}, 1) || left(own.role, 1) IN ('su', 'ua', 'au')) IS NOT TRUE"""
    repaired_turn_sql = """struct(
        get(turns, source.index).turn AS turn,
        coalesce(source.role, get(turns, source.index).role) AS role,
        coalesce(get(turns, source.index).text, '') AS text)"""
    return segments.withColumn(
        "plan", make_row_udf(get_plan, _PLAN_SCHEMA)("kinds", "entry", "goal")
    ).selectExpr(
        "key.conv_id",
        "segment",
        "segments",
        f"aggregate({gaps_sql}, 0L, (total, own) -> try_add(total, own)) AS gaps",
        *(
            f"bigint(size(filter(faults, own -> own = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        f"bigint(size(filter(turns, (own, at) -> {is_illegal_sql}))) AS illegal",
        "plan.cost",
        "plan.audit",
        f"transform(plan.sources, source -> {repaired_turn_sql}) AS turns",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, segment_turns: int = 64
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per segment.

    Each output row has the ``conv_id``, a zero-based ``segment`` index, the total number of
    ``segments``, the segment's ``COUNT_COLUMNS`` and ``audit``, and its repaired ``turns``.
    ``gaps`` counts skipped turn numbers and ``illegal`` counts invalid role transitions between
    adjacent turns. Roles are identified by their first letter. Only a turn's first matching fault
    is counted: ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated``
    (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted.

    The audit has one letter per edit: Delete, Insert, Keep or Rerole. Cost ties are broken by the
    lexicographically smallest audit. An inserted turn has empty text and a null turn number.

    Turns are sorted by number, role and text, nulls first, so a repeated row is a duplicate. A null
    text is blank, a null role is never valid, and rows with a null id form one conversation. Texts
    are never truncated. Other columns are ignored regardless of their names, and empty input
    returns no rows. ``segment_turns`` limits the work per row and does not affect the repair.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    # Wrap the id in a struct to get a null-safe join key.
    columns = (
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long"),
        "role",
        valid_utf8_text(),
    )
    turns = turns.select(*columns)
    sizes = (
        turns.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {segment_turns}")
    )
    turns = lookup(turns, sizes, "key")
    segments = _with_terminal_states(
        _detect_faults(_segment_short_conversations(turns.filter("size IS NULL")))
    )
    if not (long_conversations := turns.filter("size IS NOT NULL")).isEmpty():
        steps_by_kind = costs.steps()

        def compose_segment_step(kinds: str) -> list:
            return compose_steps([steps_by_kind[kind] for kind in kinds])

        long_segments = storage.materialize(
            _detect_faults(
                _segment_long_conversations(long_conversations, segment_turns)
            ),
            "segments",
        )
        segment_steps = repartition_fixed(
            long_segments.select("key", "segment", "segments", "kinds"),
            "key",
            "segment",
        )
        segment_steps = segment_steps.withColumn(
            "step", make_row_udf(compose_segment_step, _STEP_SCHEMA)("kinds")
        )
        boundary_states = _find_boundary_states(segment_steps, segment_turns).hint(
            "merge"
        )
        segments = segments.unionByName(
            long_segments.join(boundary_states, ["key", "segment"])
        )
    return _repair_segments(segments, costs)


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Aggregate repaired segments into ``COUNT_COLUMNS`` totals and a full ``audit`` per ``conv_id``."""
    audit_sql = "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
    totals = (F.try_sum(name).alias(name) for name in COUNT_COLUMNS)
    return segments.groupBy("conv_id").agg(*totals, F.expr(audit_sql))


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode segments into rows of ``conv_id``, ``turn``, ``role``, ``text`` and ``source_turn``.

    Turns are renumbered consecutively from 0. ``source_turn`` is the original number, or null for
    an inserted turn. A conversation whose turns were all deleted has no rows. Only multi-segment
    conversations are shuffled. ``segments`` is read more than once, so materialize it first.
    """
    keyed = segments.selectExpr(
        "struct(conv_id) AS key", "segment", "segments", "turns"
    )
    single_segment = keyed.filter("segments = 1")
    multi_segment = keyed.filter("segments > 1")
    sizes = multi_segment.selectExpr("key", "segment", "size(turns) AS size")
    starts = with_running_totals(sizes, "key", ["segment"], start="size").drop("size")
    return (
        single_segment.selectExpr("*", "0L AS start")
        .unionByName(multi_segment.join(starts.hint("merge"), ["key", "segment"]))
        .selectExpr("key.conv_id", "start", "posexplode(turns) AS (at, own)")
        .selectExpr(
            "conv_id",
            "start + at AS turn",
            "own.role",
            "own.text",
            "own.turn source_turn",
        )
    )
