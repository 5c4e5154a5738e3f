"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, size, split, when

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df
from tributary.llm import tree_contraction
from tributary.llm.jobs import find_shared_prefixes, prefix_report
from tributary.llm.prefix_trie import PrefixTrie
from tributary.llm.sql import SHARED_PREFIXES
from tributary.llm.tree_contraction import subtree_totals, with_subtree_totals


def create_turns_df(spark, rows):
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return with_conflicting_columns(turns_df).withColumns(
        {"depth": lit(-1), "parent": lit("own")}
    )


def reference_report(conversations):
    """Yield the expected report rows for a mapping of conversation ID to ordered turns."""
    node_by_edge = {}
    conv_ids = defaultdict(list)
    ending_conv_ids = defaultdict(list)
    node_info = {0: (None, 0, "")}
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            parent = node
            node = node_by_edge.setdefault((node, turn), len(node_by_edge) + 1)
            node_info[node] = parent, depth, turn[1]
            conv_ids[node].append(conv_id)
        ending_conv_ids[node].append(conv_id)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, (parent, depth, text) in reversed(node_info.items()):
        leaf_counts[node] += not child_counts[node]
        saved_bytes[node] += (len(conv_ids[node]) - 1) * len(text.encode())
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_bytes[parent] += saved_bytes[node]
        parent_conv_id = None if parent is None else conv_ids[parent][0]
        digest = hashlib.sha256(
            ",".join(map(str, ending_conv_ids[node])).encode()
        ).hexdigest()
        totals = child_counts[node], leaf_counts[node], saved_bytes[node]
        yield conv_ids[node][0], depth, parent_conv_id, len(
            conv_ids[node]
        ), *totals, digest


@pytest.fixture
def rounds(monkeypatch):
    """Capture the forest at the start of each tree contraction round."""
    forests = []
    materialize_counting = tree_contraction.materialize_counting
    monkeypatch.setattr(
        tree_contraction,
        "materialize_counting",
        lambda df, **kwargs: forests.append(df) or materialize_counting(df, **kwargs),
    )
    return forests


def test_mixed_tree_shapes_contract_in_few_rounds(spark, rounds):
    rng = random.Random(0)
    parents = [None, *range(1499)]
    parents += [700] * 500 + list(range(0, 1000, 2))
    parents += [rng.randrange(1500, node) for node in range(2500, 3000)]
    parents += [None, -5, 3001, 3002]
    weights = [rng.choice([None, -3, 1, 8]) for _ in parents]
    totals = Counter(dict(enumerate(weight or 0 for weight in weights)))
    for node, parent in reversed(list(enumerate(parents))):
        totals[parent] += totals[node]

    rows = list(zip(range(len(parents)), parents, weights, strict=True))
    nodes_df = create_df(spark, "node long, parent long, weight long", rows)
    child_counts = Counter(parents)
    expected = [
        (node, child_counts[node], totals[node]) for node in range(len(parents))
    ]
    assert_rows(subtree_totals(nodes_df, total=col("weight")), expected)
    assert len(rounds) < 25


def test_subtree_totals_allow_segments_that_are_not_paths(spark):
    rng = random.Random(1)
    parents, depths = [None, -1], [0, 0]
    for node in range(2, 400):
        parents.append(node - 1 if rng.random() < 0.9 else rng.randrange(node))
        depths.append(depths[parents[-1]] + 1)
    weights = [rng.choice([None, -3, 1, 8]) for _ in parents]
    totals = Counter(dict(enumerate(weight or 0 for weight in weights)))
    child_counts = Counter(parents)
    for node, parent in reversed(list(enumerate(parents))):
        totals[parent] += totals[node]

    rows = list(zip(range(400), parents, depths, weights, strict=True))
    nodes_df = create_df(spark, "node long, parent long, depth long, weight long", rows)
    segment_key = when(col("node") % 17 > 0, floor(col("node") / 60))
    result_df = with_subtree_totals(nodes_df, [segment_key], total=col("weight"))
    assert_rows(
        result_df, [(*row, child_counts[row[0]], totals[row[0]]) for row in rows]
    )


def test_long_conversations_do_not_add_contraction_rounds(spark, rounds):
    prefix = [("user", f"turn {n}") for n in range(1500)]
    conversations = {1: prefix, 2: [*prefix[:700], *prefix], 3: prefix[:40]}
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert_rows(
        prefix_report(create_turns_df(spark, rows)), reference_report(conversations)
    )
    assert len(rounds) == 2


def test_subtree_totals_rejects_cycles(spark):
    nodes_df = create_df(spark, "node long, parent long", [(1, 2), (2, 1), (3, 1)])
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(nodes_df, size=lit(1))


def test_trie_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr("tributary.operators.ordering.NUMBERS_PER_SLICE", 4)
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("user", "hé"),
        ("assistant", "hi"),
        ("", ""),
        ("us", "erhi"),
    ]
    ids = [n * 9001 for n in range(-40, 80)]
    conversations = {
        conv_id: rng.choices(messages, [6, 2, 1, 1, 1], k=conv_id % 7)
        for conv_id in ids
    }
    long_turn = ("user", "long " * 400_000)
    conversations |= {
        1: [long_turn] * 2,
        2: [long_turn],
        3: [("user", long_turn[1] + "!")],
    }
    conversations |= {4: messages[:1] * 20, 5: messages[:2], 6: messages[1::-1]}
    rows = [
        (conv_id, 0 if conv_id == 4 else (n * 10 or None), role or None, text or None)
        for conv_id, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns_df = create_turns_df(spark, [*rows, (None, 1, "user", "hi")])
    conv_ids_df = create_df(
        spark, "conv_id long", [(conv_id,) for conv_id in (*ids, ids[0], None)]
    )
    assert_rows(prefix_report(turns_df, conv_ids_df), reference_report(conversations))


def test_saved_tokens_use_custom_token_count(spark):
    rows = [(1, 0, "user", "one two three"), (2, 0, "user", "one two three")]
    trie = PrefixTrie.build(
        create_turns_df(spark, rows), tokens=size(split("text", " "))
    )
    end_nodes_df = trie.ends.join(trie.nodes.drop("conv_id"), "node")
    assert_rows(
        end_nodes_df.select("conv_id", "depth", "saved_tokens"), [(1, 1, 3), (2, 1, 3)]
    )


def test_job_matches_reference_sql_with_tied_and_duplicate_turns(spark, corpus):
    assert_matches_sql(find_shared_prefixes(spark, corpus), SHARED_PREFIXES, corpus)
