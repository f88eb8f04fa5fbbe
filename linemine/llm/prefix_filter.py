"""Exact prefix filtering to split large groups of heavily overlapping sets, such as templated pages.

Each set's shingles are ordered by ascending document frequency. Two similar sets must share a
shingle within a short prefix (Xiao et al. 2008), and the same holds for each subsequent shared
shingle. Large groups are therefore split repeatedly by their members' next shared shingle for as
long as this lowers the estimated cost, and similar sets always remain together in at least one
group. Shingles that occur in exactly the same sets carry the same information, so they are
collapsed into one weighted shingle.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.joins import lookup

# Cost of shuffling one row to a group, measured in signature comparisons.
ROW_COST = 32


def _rank_shared_shingles(sets: DataFrame) -> DataFrame:
    """Collect each text's shared shingles and an end sentinel into ``steps``.

    Shingles are ranked rarest first; ``before`` is the total weight ranked ahead of each one.
    """
    postings = sets.selectExpr("text", "size", "explode(set) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS n"), F.expr("bit_xor(text) AS who")
    )
    equiv_classes = shingle_stats.filter("n > 1").groupBy("n", "who")
    equiv_classes = equiv_classes.agg(
        F.expr("min(shingle) AS shingle"), F.expr("count(*) AS weight")
    ).drop("who")
    suffix_window = Window.partitionBy("text").orderBy(F.desc("n"), F.desc("shingle"))
    shared = lookup(postings, equiv_classes, "shingle").dropna()
    shared = shared.withColumn(
        "before", F.col("size") - F.sum("weight").over(suffix_window)
    )
    sentinel = "array(struct(size AS before, 0L AS shingle, 0L AS weight))"
    steps = F.expr(
        f"collect_list(struct(before, shingle, weight)) || {sentinel} AS steps"
    )
    return shared.groupBy("text", "size").agg(steps).drop("size")


def _prune_and_estimate_cost(members: DataFrame) -> tuple[DataFrame, float]:
    """Drop groups that cannot yield a new edge; return the remaining rows and their comparison cost.

    Each group member is compared with ``lefts`` members: either those that could be the smaller
    set of a pair or those outside the group's ``main`` component, whichever are fewer.
    """
    agg_exprs = (
        "count(*) AS n",
        "count_if(may_be_smaller) AS smaller",
        "min(size) AS least",
    )
    component_stats = members.groupBy("group", "component").agg(*map(F.expr, agg_exprs))
    group_stats = component_stats.groupBy("group").agg(
        F.expr("least(sum(smaller), sum(n) - max(n)) AS lefts"),
        F.expr(
            "if(sum(n) - max(n) < sum(smaller), max_by(component, n), NULL) AS main"
        ),
        F.expr("min(least) AS least"),
    )
    members = lookup(members, group_stats.filter("lefts > 0"), "group").filter(
        "lefts > 0"
    )
    members = storage.materialize(members, "prefixes")
    return (
        members,
        members.selectExpr(f"coalesce(sum(1D * lefts + {ROW_COST}), 0)").first()[0],
    )


def _split_by_next_shingle(
    members: DataFrame, steps: DataFrame, threshold: float
) -> DataFrame:
    """Emit one row per member and shingle that could be the next it shares with a similar set."""

    def build_overlap_predicate(partner_size: str) -> str:
        min_overlap = f"{threshold / (1 + threshold)}D * (size + {partner_size}) - 1e-6"
        return f"matched + size - step.before >= {min_overlap}"

    can_match = build_overlap_predicate(f"greatest(least, {threshold}D * size)")
    next_steps = (
        f"explode(filter(steps, step -> step.before >= passed AND {can_match})) AS step"
    )
    return (
        members.join(steps.hint("merge"), "text")
        .selectExpr("*", next_steps)
        .selectExpr(
            "xxhash64(group, step.shingle) AS group",
            *("text", "node", "component", "size"),
            "matched + step.weight AS matched",
            "step.before + step.weight AS passed",
            f"{build_overlap_predicate('size')} AS may_be_smaller",
        )
    )


def build_prefix_groups(sets: DataFrame, threshold: float) -> tuple[DataFrame, float]:
    """Return candidate groups covering all similar cross-component pairs, and their estimated cost.

    ``sets`` has columns ``node``, ``component``, ``set`` and ``size``. The result has one row per
    ``group`` and ``node``. Each such pair shares a group in which at least one has ``is_left`` set.
    """
    sets = storage.materialize(
        sets.withColumn("text", F.xxhash64("node", "set")), "sets"
    )
    sets = sets.dropDuplicates(["text"])
    steps = storage.materialize(_rank_shared_shingles(sets), "steps")
    finalized = []
    initial_cols = (
        "0L AS group",
        "0L AS matched",
        "0L AS passed",
        "true AS may_be_smaller",
    )
    active, cost = _prune_and_estimate_cost(
        sets.selectExpr("text", "node", "component", "size", *initial_cols)
    )
    while True:
        oversized = active.filter(f"lefts > {ROW_COST}")
        unsplit_cost = oversized.selectExpr(
            f"coalesce(sum(1D * lefts + {ROW_COST}), 0)"
        ).first()[0]
        subgroups = _split_by_next_shingle(oversized, steps, threshold)
        if not unsplit_cost or subgroups.count() * ROW_COST >= unsplit_cost:
            break
        subgroups, split_cost = _prune_and_estimate_cost(subgroups)
        if split_cost >= unsplit_cost:
            break
        finalized.append(active.filter(f"lefts <= {ROW_COST}"))
        active = subgroups
        cost = cost - unsplit_cost + split_cost
    members = reduce(DataFrame.unionByName, finalized, active).groupBy(
        "group", "node", "component"
    )
    is_left = F.expr("bool_or(coalesce(component != main, may_be_smaller)) AS is_left")
    return members.agg(is_left), cost
