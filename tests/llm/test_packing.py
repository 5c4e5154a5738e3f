import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan
from tributary.llm.jobs import pack_conversations, pack_documents
from tributary.llm.packing import (
    SequenceLimits,
    Segment,
    fill_bins,
    pack_dialogues,
    pack_examples,
    pack_stream,
    explode_segments,
)
from tributary.llm.tokens import Encoder


def example(doc_id, length, prompt_tokens=0):
    ids = np.arange(length, dtype="<u4")
    return Segment(doc_id, 0, ids, ids >= prompt_tokens, length)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 16), st.integers(1, 16)), min_size=16, max_size=16
    )
)
def test_bins_match_reference_dot_product_heuristic(sizes):
    limits, expected = SequenceLimits(32, 4, 16), []
    pending = [
        example(n, prompt + answer, prompt) for n, (prompt, answer) in enumerate(sizes)
    ]
    actual = [
        [segment.doc_id for segment in segments]
        for segments in fill_bins(pending, limits, None)
    ]
    weights = [
        sum(seg.demand[d] for seg in pending) / len(pending) / limits[d]
        for d in range(3)
    ]

    def dot_product(segment):
        return sum(
            weights[d] * segment.demand[d] * capacity[d] / limits[d] ** 2
            for d in range(3)
        )

    while pending:
        capacity = list(limits)
        expected.append([])
        while candidates := [
            seg
            for seg in pending
            if all(seg.demand[d] <= capacity[d] for d in range(3))
        ]:
            best = max(candidates, key=dot_product)
            expected[-1].append(best.doc_id)
            pending = [seg for seg in pending if seg is not best]
            capacity = [capacity[d] - best.demand[d] for d in range(3)]
    assert actual == expected


@settings(deadline=None)
@given(
    sizes=st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=30),
    limits=st.builds(
        SequenceLimits, st.integers(1, 24), st.integers(1, 5), st.integers(1, 24)
    ),
    max_gap=st.none() | st.integers(0, 4),
    pool_size=st.integers(1, 12),
)
def test_every_token_is_packed_exactly_once_within_limits(
    sizes, limits, max_gap, pool_size
):
    examples = [
        example(n, prompt + answer, prompt) for n, (prompt, answer) in enumerate(sizes)
    ]
    packed_ids = defaultdict(list)
    for segments in pack_stream(examples, limits, max_gap, pool_size):
        loss_tokens = sum(
            (segment.ids >= sizes[segment.doc_id][0]).sum() for segment in segments
        )
        assert 0 < sum(len(segment.ids) for segment in segments) <= limits.tokens
        assert len(segments) <= limits.segments
        assert (
            loss_tokens
            == sum(segment.loss_tokens for segment in segments)
            <= limits.loss_tokens
        )
        for segment in segments:
            assert segment.ids[0] == segment.start
            packed_ids[segment.doc_id] += segment.ids.tolist()
    assert [sorted(packed_ids[ex.doc_id]) for ex in examples] == [
        ex.ids.tolist() for ex in examples
    ]


def test_examples_with_complementary_demands_share_a_sequence():
    long_answers = [example(n, 5, 1) for n in range(4)]
    short_answers = [example(n, 5, 4) for n in range(4, 8)]
    bins = fill_bins(
        [*short_answers, *long_answers],
        SequenceLimits(tokens=10, segments=4, loss_tokens=5),
        None,
    )
    assert [[segment.doc_id for segment in segments] for segments in bins] == [
        [0, 4],
        [1, 5],
        [2, 6],
        [3, 7],
    ]


def test_examples_within_limits_are_split_only_if_max_gap_is_set():
    examples = [example(n, 7) for n in range(10)]
    assert [
        len(segments) for segments in fill_bins(examples, SequenceLimits(10), None)
    ] == [1] * 10
    assert len(list(fill_bins(examples, SequenceLimits(10), 0))) == 7


def test_prompts_are_packed_with_answers_and_excluded_from_loss(spark, plain_ids):
    # Synthetic instructions and answers.
    rows = [
        (n, random_text(n, 1 + n % 7), random_text(-n, 1 + n % 4)) for n in range(40)
    ] + [(40, None, None)]
    examples_df = create_df(spark, "doc_id long, question string, text string", rows)
    packed_df = pack_examples(
        examples_df, Encoder(), 9, SequenceLimits(64, 3, 24), "question", pad_id=5
    )
    actual = {}
    for sequence in packed_df.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [5] * (64 - sequence.n_tokens)
        assert len(sequence.pieces) <= 3 and sequence.loss_tokens <= 24
        for segment in sequence.pieces:
            actual[segment.doc_id] = (
                ids[segment.offset : segment.offset + segment.length],
                segment.loss_tokens,
            )
    assert actual == {
        doc_id: ([*plain_ids(question), *plain_ids(text), 9], len(plain_ids(text)) + 1)
        for doc_id, question, text in rows
    }


def test_conversations_are_fully_packed_with_loss_on_assistant_turns(spark, plain_ids):
    # Synthetic conversations.
    conversations = {
        1: [
            ("system", "be brief"),
            ("user", "hi"),
            ("assistant", "hello"),
            ("user", "bye"),
        ],
        2: [(None, None), ("assistant", "")],
        3: [("user", random_text(1, 30)), ("assistant", random_text(2, 40))] * 2,
    }
    rows = [
        (conv_id, n * 9000 or None, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    schema = "conv_id long, turn long, role string, text string"
    turns_df = with_conflicting_columns(
        create_df(spark, schema, [(None, 0, "user", "no id"), *rows[::-1]])
    )
    actual = defaultdict(dict)
    for sequence in pack_dialogues(
        turns_df, Encoder(), 9, SequenceLimits(64, 3, 24)
    ).collect():
        mask = np.unpackbits(np.frombuffer(sequence.loss_mask, np.uint8)).astype(bool)
        tokens = list(
            zip(np.frombuffer(sequence.ids, "<u4").tolist(), mask.tolist(), strict=True)
        )
        assert (
            mask.sum() == sequence.loss_tokens <= 24
            and not mask[sequence.n_tokens :].any()
        )
        for segment in sequence.pieces:
            actual[segment.doc_id][segment.start] = tokens[
                segment.offset : segment.offset + segment.length
            ]
    assert [len(actual[conv_id]) > 1 for conv_id in conversations] == [
        False,
        False,
        True,
    ]
    for conv_id, turns in conversations.items():
        expected = []
        for role, text in turns:
            expected += [(token_id, False) for token_id in plain_ids(f"{role or ''}\n")]
            expected += [
                (token_id, role == "assistant") for token_id in (*plain_ids(text), 9)
            ]
        assert [
            token for _, tokens in sorted(actual[conv_id].items()) for token in tokens
        ] == expected


def test_keep_powers_of_two_skips_padding_for_power_of_two_lengths(spark):
    docs = documents(spark, [(length, " the" * (length - 1)) for length in (7, 8, 9)])
    sequences = pack_examples(
        docs, Encoder(), 0, SequenceLimits(16, 1), keep_powers_of_two=True
    ).collect()
    assert {seq.n_tokens: len(seq.ids) // 4 for seq in sequences} == {
        7: 16,
        8: 8,
        9: 16,
    }


def test_packs_null_empty_duplicate_and_long_rows(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(0, 40_000)),
    ]
    segments_df = explode_segments(pack_examples(documents(spark, rows), Encoder(), 0))
    actual = defaultdict(list)
    expected = defaultdict(list)
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        actual[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*plain_ids(text), 0]
    assert actual == expected


def test_empty_input_returns_no_sequences_and_zero_limit_raises(spark):
    assert pack_examples(documents(spark, []), Encoder(), 0).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(documents(spark, []), Encoder(), 0, SequenceLimits(loss_tokens=0))


def test_job_fills_sequences_without_shuffle(spark, corpus, plain_ids):
    ids_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_corpus_rows(corpus, "documents")
    }
    result_df = pack_documents(spark, corpus)
    assert "Exchange" not in get_executed_plan(result_df)
    segments = result_df.collect()
    seq_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == seq_lengths[segment.sequence_id]
        seq_lengths[segment.sequence_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.start):
        expected_ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.start, segment.ids_crc32) == (
            doc_lengths[segment.doc_id],
            zlib.crc32(expected_ids),
        )
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        doc_lengths[segment.doc_id] += segment.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(seq_lengths.values()) <= 1024 and sum(
        seq_lengths.values()
    ) > 0.99 * 1024 * len(seq_lengths)


def test_conversation_job_fills_loss_budget_with_assistant_tokens(
    spark, tables, plain_ids
):
    corpus = str(tables / "sf0.01")
    turns = read_corpus_rows(corpus, "conversations")
    answers = [turn["text"] for turn in turns if turn["role"] == "assistant"]
    sequences = pack_conversations(spark, corpus).collect()
    loss_tokens = sum(sequence.loss_tokens for sequence in sequences)
    assert (
        loss_tokens
        == sum(len(plain_ids(text)) + 1 for text in answers)
        > 0.9 * 1664 * len(sequences)
    )
    assert all(
        sequence.loss_tokens <= 1664 and len(sequence.pieces) <= 8
        for sequence in sequences
    )
    assert loss_tokens < sum(sequence.n_tokens for sequence in sequences)
