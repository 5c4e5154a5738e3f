"""Build a trie of shared conversation prefixes and measure the tokens prefix caching would save.

Each node is a distinct prefix of turns. Its 128-bit id is derived from the digests and positions of
those turns, so texts are read once and never shuffled, and a conversation of any length can be
distributed across tasks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from tributary.functions.columns import floor_div
from tributary.llm.tree_contraction import with_subtree_totals
from tributary.operators.ordering import (
    fixed_width_slice_id,
    with_row_number,
    with_running_aggregate,
)
from tributary.operators.relational import union_all
from tributary.operators.skew import salted_join
from tributary.session import materialize, materialize_step, release

ROOT_NODE_ID = bytes(16)
IDS_PER_BLOCK = 1 << 16

_HASH_HALF_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes`` and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node's *members* are the conversations that start with its prefix. Each node row contains:

    - ``node``, ``parent`` and ``depth``, which is 0 for the root;
    - ``conv_id`` and ``parent_conv_id``: the smallest member id of the node and of its parent;
    - ``n_convs``, ``n_children`` and ``n_leaves``: its member, child and subtree leaf counts;
    - ``saved_tokens``: the subtree sum of each node's last-turn tokens times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
    ) -> Self:
        """Build a trie from ``turns`` with columns ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conversations`` may list additional ids, which have no turns and end at the root.
        ``tokens`` is a turn's token count and defaults to the UTF-8 byte length of its full text.

        Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls first), with
        ties broken by digest. A null role or text is treated as empty. Rows with a null ``conv_id``
        are dropped, other columns are ignored, and empty input yields no nodes, not even a root.
        """
        hashed_turns = materialize_step(lambda: _steps(turns, tokens))
        conv_ids = (
            (turns if conversations is None else conversations)
            .select(_conv_id_as_long())
            .dropna()
        )
        terminal_node = _node_id_from_halves(
            *(zeroifnull(bit_xor(half)) for half in _HASH_HALF_COLUMNS)
        ).alias("node")
        terminals = materialize(
            union_all([hashed_turns, conv_ids]).groupBy("conv_id").agg(terminal_node)
        )
        tree = materialize_step(
            lambda: _add_parent_info(materialize(_build_nodes(hashed_turns, terminals)))
        )
        release(hashed_turns)
        surrogate_keys = {"node": col("number"), "parent": col("parent_number")}
        # Nodes with the same smallest member id all lie on that conversation's path.
        nodes = with_subtree_totals(
            tree.withColumn("names", struct("node", "parent"))
            .withColumns(surrogate_keys)
            .drop("number", "parent_number"),
            ["conv_id", fixed_width_slice_id(tree, "depth")],
            n_leaves=(col("n_children") == 0).cast("long"),
            saved_tokens=(col("n_convs") - 1) * col("tokens"),
        )
        release(tree)
        node_cols = ["names.*", "conv_id", "depth", "parent_conv_id"]
        return cls(
            nodes.select(
                *node_cols, "n_convs", "n_children", "n_leaves", "saved_tokens"
            ),
            terminals,
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids ending at each.

        The ids are hashed in ascending order, joined by commas. SHA-256 must consume them
        sequentially, so Spark sorts and serialises them in blocks that are streamed through the
        hash. The full id list is never held in memory.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            blocks = (block for batch in batches for block in batch.to_pylist())
            for node, node_blocks in groupby(blocks, itemgetter("node")):
                digest = hashlib.sha256(next(node_blocks)["ids"].encode())
                for block in node_blocks:
                    digest.update(f",{block['ids']}".encode())
                yield {"node": node, "ends_sha256": digest.hexdigest()}

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.RecordBatch.from_pylist(list(rows))
                for rows in batched(iter_digests(batches), 4096)
            )

        block_id = floor_div(col("conv_id"), IDS_PER_BLOCK).alias("block")
        ids_csv = concat_ws(
            ",", sort_array(collect_list("conv_id")).cast("array<string>")
        )
        blocks = self.ends.groupBy("node", block_id).agg(ids_csv.alias("ids"))
        sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
        digests = sorted_blocks.mapInArrow(
            hash_partition, "node binary, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        joined = self.nodes.join(digests, "node", "left")
        return joined.fillna({"ends_sha256": empty_digest})


def _conv_id_as_long() -> Column:
    return col("conv_id").cast("long").alias("conv_id")


def _node_id_from_halves(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _steps(turns: DataFrame, tokens: Column | None) -> DataFrame:
    """Compute each turn's ``depth``, ``tokens`` and the hash halves XORed into its node id."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    serialized_turn = concat_ws(":", octet_length(role), role, text)
    digest = substring(unhex(sha2(serialized_turn, 256)), 1, 16).alias("digest")
    # Duplicate turns can appear in any order. A unique tiebreaker lets them spread across tasks.
    sort_key = struct(
        "turn", digest, monotonically_increasing_id().alias("copy")
    ).alias("place")
    token_count = (
        (octet_length(text) if tokens is None else tokens).cast("long").alias("tokens")
    )
    turn_digests = materialize(
        turns.dropna(subset="conv_id").select(_conv_id_as_long(), sort_key, token_count)
    )
    halves = [
        xxhash64(lit(half), "depth", "place.digest").alias(half)
        for half in _HASH_HALF_COLUMNS
    ]
    numbered = with_row_number(turn_digests, ["conv_id"], ["place"], "depth")
    return numbered.select("conv_id", "depth", "tokens", *halves)


def _build_nodes(hashed_turns: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build the root and one node per distinct prefix, each with a surrogate key in ``number``."""
    xor_cols = {f"node_{half}": col(half) for half in _HASH_HALF_COLUMNS}
    slice_id = fixed_width_slice_id(hashed_turns, "depth")
    prefixes = with_running_aggregate(
        hashed_turns, ["conv_id"], ["depth"], slice_id, bit_xor, **xor_cols
    ).select(
        _node_id_from_halves(*map(col, xor_cols)).alias("node"),
        _node_id_from_halves(
            *(col(name).bitwiseXOR(turn_hash) for name, turn_hash in xor_cols.items())
        ).alias("parent"),
        *("depth", "conv_id", "tokens"),
    )
    root_rows = terminals.select(
        lit(ROOT_NODE_ID).alias("node"), lit(0).alias("depth"), "conv_id"
    )
    by_node = union_all([prefixes, root_rows]).groupBy("node", "parent", "depth")
    return by_node.agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("tokens").alias("tokens"),
    ).withColumn("number", monotonically_increasing_id())


def _add_parent_info(nodes: DataFrame) -> DataFrame:
    """Add each parent's surrogate key and smallest member id.

    The join is salted to handle skew, since the root may be the parent of most nodes.
    """
    parents = nodes.select("node", "number", "conv_id")
    parents = parents.toDF("parent", "parent_number", "parent_conv_id")
    non_root_nodes = salted_join(nodes.filter("depth > 0"), parents, ["parent"])
    return union_all([non_root_nodes, nodes.filter("depth = 0")])
