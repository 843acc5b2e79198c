"""Tests that both BPE encoders and the decoder match the ``tokenizers`` library on arbitrary text."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import bpe, tokenizing
from starwright.llm.tokenizing import (
    BYTE_TO_SYMBOL,
    TokenizerFile,
    library_encoder,
    open_tokenizer,
)
from tests.llm.brute_force import library_tokenizer, token_ids
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose
from tests.support import sort_rows, rows_of

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [*" \n\t  \x85aAéİΣ'sl1!́", "<|endoftext|>", "</w>"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("encoder", [bpe.speculative_encoder, library_encoder])
def test_encoders_match_library_on_edge_cases_and_latin_characters(name, encoder):
    long_word = "".join(random.Random(0).choices("abcdefghij", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        *(f"a{chr(code)}b {chr(code)}  1{chr(code) * 2}!" for code in range(0x800)),
    ]
    assert encoder(open_tokenizer(name))(pa.array(texts)).to_pylist() == [
        token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_speculative_encoder_matches_library_on_arbitrary_text(name, texts):
    encoded = bpe.speculative_encoder(open_tokenizer(name))(pa.array(texts))
    assert encoded.to_pylist() == [token_ids(text, name) for text in texts]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_PIECES", 50)
    encoder = library_encoder(open_tokenizer(TOKENIZER_FILES[0]))
    for text in map(prose, [1, 2, 1, 3, 2]):
        assert encoder(pa.array([text])).to_pylist() == [token_ids(text)]


@pytest.mark.parametrize("seed", range(20))
def test_verification_flags_exactly_the_greedy_tokenization_mismatches(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 15:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = [chr(BYTE_TO_SYMBOL.get(byte, byte)) for byte in range(256)] + tokens[2:]
    table = bpe.MergeTable(
        {
            "vocab": dict(zip(vocab, range(999))),
            "merges": merges,
            "end_of_word_suffix": None,
        }
    )

    words = np.array(rng.choices(b"ab", k=8 * 200)).reshape(200, 8)
    proposed, word_index = table.propose(words.ravel(), np.arange(201) * 8)
    mismatches = [
        i
        for i in range(200)
        if proposed[word_index == i].tolist() != table.merge_exactly(words[i].tolist())
    ]
    assert table.failing_words(proposed, word_index).tolist() == mismatches


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoder_matches_library_on_arbitrary_ids(name):
    rng = random.Random(0)
    id_lists = [
        [],
        [49407, 50256, 99_999],
        *([rng.randrange(limit) for _ in range(30)] for limit in [300, 50_000] * 50),
    ]
    expected = [
        library_tokenizer(name).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert bpe.Decoder(open_tokenizer(name))(
        pa.array([*id_lists, None, [None, -1]])
    ) == [*expected, "", ""]


def test_byte_level_round_trip_preserves_text(spark):
    tokenizer = open_tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert rows_of(decoded, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text(
            encoding="utf-8"
        )
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        TokenizerFile(str(tmp_path / "other.json"))
