"""Subtree aggregation over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round *compresses* chains by splicing out an independent set of single-child nodes, then
*rakes* (removes) the leaves. A removed node's weights are added to its parent, so a node's total
always equals its weights plus the totals of its remaining children. Every round removes a constant
fraction of the nodes regardless of tree shape, so there are O(log n) rounds and the total work is
a few passes over the data. The rounds are then expanded in reverse order.

If the caller knows which nodes are likely to share a path, an initial compression step collapses
whole chains at once. The number of remaining rounds then depends on branching rather than depth.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tributary.operators.relational import union_all
from tributary.session import materialize, materialize_counting, release


def subtree_totals(nodes: DataFrame, **weights: Column) -> DataFrame:
    """Return each ``node`` with ``n_children`` and each weight summed over it and its descendants.

    ``nodes`` must have a unique 64-bit ``node`` and a ``parent``; a node whose parent is null or
    missing is a root. Each weight is a row-level expression that may reference ``n_children``;
    nulls count as 0. The input is scanned twice. Raises ``ValueError`` if there is a cycle.
    """
    weight_cols = list(weights)
    is_leaf = col("n_children") == 0
    forest = _init_node_weights(nodes, weights).select(
        "node", "parent", "n_children", "child", *weight_cols
    )
    rounds = []
    while True:
        forest, counts = materialize_counting(forest, leaves=is_leaf, others=~is_leaf)
        rounds.append(forest)
        if not counts["others"]:
            break
        if not counts["leaves"]:
            raise ValueError("The parent links form a cycle")
        compressed = _contract_nodes(forest, _is_spliced(len(rounds) - 1), weight_cols)
        forest = _contract_nodes(compressed, is_leaf, weight_cols)

    totals = forest.select("node", *weight_cols)
    for i in reversed(range(len(rounds) - 1)):
        prev_totals = totals
        totals = materialize(_expand_totals(totals, rounds[i], i, weight_cols))
        release(prev_totals, rounds[i + 1])
    return rounds[0].select("node", "n_children").join(totals, "node")


def with_subtree_totals(
    nodes: DataFrame, partition_by: Sequence[Column | str], **weights: Column
) -> DataFrame:
    """Add the :func:`subtree_totals` columns to ``nodes``, which must also have a ``depth``.

    Nodes with equal ``partition_by`` values are processed in one task, and their chains are
    compressed before the first round. The choice does not affect the totals, but partitions that
    each cover a segment of a single path need the fewest rounds.
    """
    bottom_up = Window.partitionBy("__stretch").orderBy(desc("depth"), "node")
    extends_chain = (col("n_children") == 1) & lag("node").over(bottom_up).eqNullSafe(
        col("child")
    )
    # Identify a chain by its deepest node, the only one that can have children outside the chain.
    chain_id = last(when(~col("__extends"), col("node")), ignorenulls=True)
    top_down = Window.partitionBy("__stretch", "__chain").orderBy("depth")
    ancestor_window = top_down.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = [
        zeroifnull(F.sum(name).over(ancestor_window)).alias(name) for name in weights
    ]
    chain_nodes = materialize(
        _init_node_weights(
            nodes.withColumn("__stretch", struct(*partition_by)), weights
        )
        .withColumn("__extends", extends_chain)
        .withColumn(
            "__chain",
            chain_id.over(bottom_up.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("__above", struct(*prefix_sums))
        .drop("__stretch", "__extends", "child")
    )
    chains = chain_nodes.groupBy(col("__chain").alias("node")).agg(
        min_by("parent", "depth").alias("parent"),
        *(F.sum(name).alias(name) for name in weights)
    )
    totals = subtree_totals(chains, **{name: col(name) for name in weights})
    chain_totals = totals.select(
        col("node").alias("__chain"), struct(*weights).alias("__top")
    )
    node_totals = {name: col("__top")[name] - col("__above")[name] for name in weights}
    return (
        chain_nodes.join(chain_totals, "__chain")
        .withColumns(node_totals)
        .drop("__chain", "__above", "__top")
    )


def _init_node_weights(nodes: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    """Add ``n_children``, ``child`` and each node's initial weights."""
    # The XOR of the child ids equals the child's id once only one remains, so no list is needed.
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children"), bit_xor("node").alias("child")
    )
    forest = nodes.drop("n_children", "child").join(child_stats, "node", "left")
    node_weights = {name: zeroifnull(weight) for name, weight in weights.items()}
    return forest.fillna(0, ["n_children", "child"]).withColumns(node_weights)


def _is_spliced(round_number: int) -> Column:
    """Return true for single-child nodes that hash lower than both their parent and their child."""
    node_hash, parent_hash, child_hash = (
        xxhash64(c, lit(round_number)) for c in ("node", "parent", "child")
    )
    return (
        (col("n_children") == 1)
        & isnotnull("parent")
        & (node_hash < parent_hash)
        & (node_hash < child_hash)
    )


def _contract_nodes(
    forest: DataFrame, is_removed: Column, weights: Sequence[str]
) -> DataFrame:
    """Remove the ``is_removed`` nodes, which must be non-adjacent and have at most one child each.

    A removed node sends one message to its parent and one to its child. A single shuffle groups
    each node with its messages, and map-side aggregation combines them first, whatever the fan-in.
    """
    node, parent, child, n_children = map(
        col, ("node", "parent", "child", "n_children")
    )
    agg_funcs = {"parent": bit_xor, "child": bit_xor, "n_children": F.sum}
    agg_funcs |= dict.fromkeys(weights, F.sum)

    def build_message(
        target: Column, is_retained: bool = False, **updates: Column
    ) -> Column:
        fields = [updates.get(name, lit(None)).alias(name) for name in agg_funcs]
        return struct(target.alias("node"), lit(is_retained).alias("stays"), *fields)

    node_weights = {name: col(name) for name in weights}
    messages = array(
        build_message(
            when(~is_removed, node),
            True,
            parent=parent,
            child=child,
            n_children=n_children,
            **node_weights
        ),
        build_message(
            when(is_removed, parent),
            child=node.bitwiseXOR(child),
            n_children=n_children - 1,
            **node_weights
        ),
        build_message(
            when(is_removed & (n_children == 1), child), parent=node.bitwiseXOR(parent)
        ),
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    grouped = forest.select(inline(messages)).dropna(subset="node").groupBy("node")
    return (
        grouped.agg(F.max("stays").alias("stays"), *agg_exprs)
        .filter("stays")
        .drop("stays")
    )


def _expand_totals(
    totals: DataFrame, forest: DataFrame, round_number: int, weights: Sequence[str]
) -> DataFrame:
    """Compute totals for all nodes in ``forest`` from those of the nodes left after its round."""
    resolved = union_all(
        [totals, forest.filter("n_children = 0").select("node", *weights)]
    )
    child_totals = resolved.select(
        col("node").alias("child"), struct(*weights).alias("below")
    )
    sums = [(col(name) + col("below")[name]).alias(name) for name in weights]
    spliced = forest.filter(_is_spliced(round_number)).join(child_totals, "child")
    return union_all([resolved, spliced.select("node", *sums)])
