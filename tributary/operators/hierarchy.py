"""Operators on parent-child hierarchies of any depth, which may contain orphans and cycles.

Both operators use pointer jumping. Each node has a ``jump`` pointer to an ancestor, initially its
parent. Each pass follows the ancestors' pointers ``JUMPS_PER_PASS`` times, multiplying the distance
covered, so the number of passes is logarithmic in the depth. A node is *resolved* once its pointer
moves past the root. If no node resolves at the maximum depth a pass can reach, there are no deeper
nodes: any that remain unresolved descend from a cycle or a missing parent and are dropped.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from tributary.operators.relational import union_all
from tributary.session import materialize, materialize_counting, release

JUMPS_PER_PASS = 2


def flatten_hierarchy(nodes: DataFrame, separator: str = "/") -> DataFrame:
    """Return ``node``, ``parent``, ``depth``, ``root`` and ``path`` for nodes connected to a root.

    ``nodes`` must have a unique ``node``, a ``parent`` that is null for a root, and a ``name``.
    """

    def extend_paths(state: DataFrame) -> DataFrame:
        root = coalesce("above.root", "root")
        path = concat_ws(separator, "above.path", "path")
        current_df = state
        for _ in range(JUMPS_PER_PASS):
            current_df = _pointer_jump(current_df, state, root=root, path=path)
        return current_df

    initial_df = nodes.withColumns(
        {"root": col("node"), "path": coalesce("name", lit(""))}
    )
    resolved_df = _iterate_until_converged(initial_df.drop("name"), extend_paths)
    return resolved_df.select("node", "parent", "depth", "root", "path")


def roll_up(
    nodes: DataFrame, measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Aggregate measures over the subtree of each node connected to a root.

    ``measures`` maps a column of ``nodes`` to an aggregate such as ``F.sum`` or ``F.max``. In each
    pass, a node propagates its partial aggregates to every ancestor it jumps to. The transitive
    closure is never materialized, so a deep tree needs no more rows than a flat one.
    """

    def propagate_measures(state: DataFrame) -> DataFrame:
        current_df, contributions = state, []
        for _ in range(JUMPS_PER_PASS):
            contributions.append(
                current_df.select(col("jump").alias("node"), *measures)
            )
            current_df = _pointer_jump(current_df, state)
        aggregates = {"jump": F.max, "depth": F.max, **measures}
        return (
            union_all([current_df, *contributions])
            .groupBy("node")
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
            )
            .dropna(subset="depth")
        )

    initial_df = materialize(nodes.select("node", "parent", *measures))
    return _iterate_until_converged(initial_df, propagate_measures).select(
        "node", *measures
    )


def _pointer_jump(
    current_df: DataFrame, state: DataFrame, **updates: Column
) -> DataFrame:
    """Replace each node's pointer with its target's pointer and apply the column ``updates``.

    ``updates`` can reference the target row as ``above``. Resolved nodes use their own id as the
    join key, because their null pointers would all be shuffled to one partition.
    """
    target_row = struct("jump", "depth", *updates)
    targets = state.select(col("node").alias("target"), target_row.alias("above"))
    pointer_updates = {
        "jump": when(col("above").isNull(), col("jump")).otherwise(col("above.jump")),
        "depth": col("depth") + coalesce(col("above.depth") + 1, lit(0)),
    }
    return (
        current_df.join(targets, coalesce("jump", "node") == col("target"), "left")
        .withColumn("above", when(col("jump").isNotNull(), col("above")))
        .withColumns(pointer_updates | updates)
        .drop("target", "above")
    )


def _iterate_until_converged(
    nodes: DataFrame, run_pass: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    state = nodes.withColumns({"jump": col("parent"), "depth": lit(0)})
    jump_distance = 1
    is_resolved = col("jump").isNull()
    while True:
        jump_distance *= JUMPS_PER_PASS + 1
        at_limit = is_resolved & (col("depth") == jump_distance - 1)
        previous_state = state
        state, counts = materialize_counting(
            run_pass(state), at_limit=at_limit, left=~is_resolved
        )
        release(previous_state)
        if not (counts["at_limit"] and counts["left"]):
            return state.filter(is_resolved)
