"""Tests that word-by-word encoding produces the same token IDs as the reference tokenizer."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthscope.llm import tokens
from hearthscope.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    *"abSTé'.,!?)]\"#<|> \t\n1Σİǅ가\u1100\u1161\u0301\u00a0\u2028\u0958",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary.definition)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


@pytest.mark.parametrize("memory", [100, 1_000_000])
def test_encoder_matches_tokenizer_on_sample_documents(
    vocabulary, plain_ids, sample_data, monkeypatch, memory
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", memory)
    encoder = Encoder(vocabulary.definition)
    for batch in pq.read_table(sample_data / "sf0.001/documents.parquet").to_batches(
        40
    ):
        assert encoder.encode(batch["text"]).to_pylist() == list(
            map(plain_ids, batch["text"].to_pylist())
        )


def test_whitespace_preserving_vocabulary_encodes_without_word_splitting():
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        Encoder(Vocabulary.load(path).definition).encode(pa.array(texts)).to_pylist()
        == expected
    )
