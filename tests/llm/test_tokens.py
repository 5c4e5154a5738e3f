import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import random_text
from tributary.llm import tokens
from tributary.llm.tokens import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!|07aZéßж漢😀\x00\x1c\x85\xa0    　́",
    *("  ", "'s", "'ll", " the", "<|endoftext|>"),
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts, 2) == [[*plain_ids(text), 2] for text in texts]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 500)
    encoder = Encoder()
    for seed in (1, 2, 1, 3, 2):
        assert encode_texts(encoder, [random_text(seed)]) == [
            plain_ids(random_text(seed))
        ]


def test_falls_back_to_full_text_encoding_unless_tokenizer_is_plain_byte_level():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello,  World. It's\nfine", "Word", ""]
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(path), texts) == expected
