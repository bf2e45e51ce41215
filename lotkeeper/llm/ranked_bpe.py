"""A ``tiktoken`` fast path for ``tokenizers`` vocabularies where the ids are provably identical.

``tokenizers`` merges only the pairs in its merge list, while ``tiktoken`` merges any adjacent pair
that concatenates to a token. Suppose that ids increase in merge order and every token encodes to
itself. An adjacent pair that forms a token has then gone through the same merges as that token
would in isolation, so it is the token's listed pair, and both libraries apply the same merges.

The libraries may use different Unicode versions, and so pre-tokenize new characters differently.
``STABLE_UNICODE_RANGES`` covers characters whose categories have long been stable.
"""

import json
from itertools import pairwise

import tiktoken
from tokenizers import Tokenizer

# Latin, Greek, Cyrillic and general punctuation, as the body of a regex character class.
STABLE_UNICODE_RANGES = r"\x00-\u052f\u2000-\u206f"

# Byte-level BPE pre-tokenization pattern. Merges never cross the boundaries of a match.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map printable bytes to Latin-1, and the rest to code points from 256 up.
_PRINTABLE_BYTES = [
    code for code in range(256) if chr(code).isprintable() and chr(code) != " "
]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def derive_mergeable_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if using ids as ranks could change the tokens."""
    model_config = json.loads(tokenizer_json)["model"]
    model = Tokenizer.from_str(tokenizer_json).model
    vocab = model_config["vocab"]
    byte_tokens = [chr(code) for code in (*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTE_MAP)]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model_config["merges"]]
    if not (
        all(token in vocab for token in byte_tokens)
        and all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        and all(len(model.tokenize(token)) == 1 for token in merged_tokens)
    ):
        return None
    return {
        token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoding from mergeable ranks, with no special tokens."""
    return tiktoken.Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
