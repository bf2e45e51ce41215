"""Tests for token counts and ids, checked against the ``tokenizers`` library on full texts."""

import json
import os
import random
import re
import sys
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers.pre_tokenizers import ByteLevel

from lotkeeper.llm import tokenizer
from lotkeeper.llm.ranked_bpe import (
    STABLE_UNICODE_RANGES,
    derive_mergeable_ranks,
    build_tiktoken_encoding,
)
from lotkeeper.llm.token_counts import count_merges, count_tokens
from lotkeeper.llm.tokenizer import DocumentEncoder, read_tokenizer_definition
from tests.llm.support import (
    to_multiset,
    documents,
    library_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)


def generate_edge_case_texts():
    """Generate random texts mixing every kind of whitespace, contractions and special tokens."""
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    parts = [
        *whitespace,
        *" " * 20,
        *"\n\n\u180e\u200b\ufeffaéàß1²!,.'漢😀",
        "'s",
        "'ll",
        "the",
        "aaaa",
    ]
    parts += ["<|endoftext|>", "<|endof"]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]


def test_token_counts_match_reference_tokenizer(spark):
    rows = [*enumerate(generate_edge_case_texts()), *make_edge_case_rows()]
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (i, len(library_ids(t))) for i, t in rows
    )


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("piece", "merges"),
    [("", 0), ("a", 0), ("aaa", 1), ("aaaa", 3), ("abc", 1), ("bcaa", 2)],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(piece, merges):
    pairs = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a"), ("a", "aa"), ("aa", "aa")]
    assert (
        count_merges(piece, {pair: rank for rank, pair in enumerate(pairs)}) == merges
    )


@pytest.mark.parametrize(
    "remembered_bytes", [2**20, 3000], ids=["remembering", "forgetting"]
)
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizer, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokenizer, "_MAX_REMEMBERED_BYTES", remembered_bytes)
    texts = generate_edge_case_texts()
    encoded = [
        ids[start:end].tolist()
        for _, ids, offsets in DocumentEncoder(spark, None, end_id=7).encode(
            pa.array(texts)
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    assert encoded == [[*library_ids(text), 7] for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_tiktoken_matches_reference_tokenizer_on_stable_unicode_ranges():
    stable_chars = re.findall(
        f"[{STABLE_UNICODE_RANGES}]", "".join(map(chr, range(2**16)))
    )
    texts = [f"a{c}b 1{c}2 !{c}'s {c}{c}  {c}\n\n{c} the{c}" for c in stable_chars]
    encoding = build_tiktoken_encoding(
        derive_mergeable_ranks(read_tokenizer_definition())
    )
    assert list(map(encoding.encode_ordinary, texts)) == list(map(library_ids, texts))


@pytest.mark.parametrize(
    ("merges", "tokens"),
    [(["b c", "a b", "ab c"], ["bc", "ab", "abc"]), (["b c", "a b"], ["ab", "bc"])],
    ids=["a token that is never reached", "ids out of merge order"],
)
def test_skips_rank_based_bpe_when_merges_would_differ(spark, tmp_path, merges, tokens):
    config = json.loads(read_tokenizer_definition()) | {"added_tokens": []}
    vocab = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens])
    }
    config["model"] |= {"vocab": vocab, "merges": merges}
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(json.dumps(config))
    ((_, encoded, _),) = DocumentEncoder(spark, str(tokenizer_path), end_id=0).encode(
        pa.array(["abc"])
    )
    assert encoded.tolist() == [vocab["a"], vocab["bc"], 0]
