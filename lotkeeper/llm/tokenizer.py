"""Batched byte-level BPE tokenization with per-word caching.

A byte-level BPE token never spans from a non-whitespace character into the following whitespace, or
from a letter into a comma or period. Texts are split at these boundaries into *words*, each including
its leading whitespace, so a text's tokens are the concatenation of its words' tokens. Words repeat
often enough that caching them avoids most of the merge work.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from lotkeeper.llm.arrays import (
    PerWorker,
    sizes_to_offsets,
    iter_chunk_slices,
    split_by_offsets,
    flatten,
)
from lotkeeper.llm.ranked_bpe import (
    STABLE_UNICODE_RANGES,
    derive_mergeable_ranks,
    build_tiktoken_encoding,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 8 * 2**20
_MAX_REMEMBERED_BYTES = 256 * 2**20
_ENTRY_OVERHEAD_BYTES = 112
_WORDS_PER_PHRASE = 16
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_END_OF_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])


def read_tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default from ``TOKENIZER_DIR``.

    Only the driver reads the file; its contents are broadcast to the executors.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
        *(re.search(r"[\s,.]", token["content"]) for token in config["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(config | {"truncation": None, "padding": None})


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for tokenization: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


class WordCache:
    """Applies a per-word function to texts, memoizing the results in a size-bounded cache."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._known, self._size = {}, 0

    def apply(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
        """Yield each chunk's row slice, per-word results, and per-text offsets into those results."""
        for rows in iter_chunk_slices(texts, _CHUNK_BYTES):
            data, offsets = flatten(texts[rows])
            is_boundary = _find_word_boundaries(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            yield rows, self._results(
                split_by_offsets(data, boundaries)
            ), np.searchsorted(boundaries, offsets)

    def _results(self, words: pa.Array) -> pa.Array:
        if self._size > _MAX_REMEMBERED_BYTES:
            self._known, self._size = {}, 0
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self._known.get, distinct_words)), self._result_type
        )
        if results.null_count:
            is_cache_miss = results.is_null().to_numpy(zero_copy_only=False)
            new_words = encoded.dictionary.filter(is_cache_miss)
            computed = self._compute(new_words)
            self._known.update(
                zip(distinct_words[is_cache_miss], computed.to_numpy(False).tolist())
            )
            self._size += (
                new_words.nbytes
                + computed.nbytes
                + len(new_words) * _ENTRY_OVERHEAD_BYTES
            )
            results = pc.replace_with_mask(results, is_cache_miss, computed)
        return results.take(encoded.indices)


class DocumentEncoder:
    """Encodes texts to the same token ids as ``tokenizers``, appending ``end_id`` to each text.

    A special token appearing in the text is encoded as that token, matching the library's default.

    Attributes:
        id_type: The smallest little-endian dtype that fits all token ids, ``<u2`` or ``<u4``.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | None, end_id: int
    ) -> None:
        definition = read_tokenizer_definition(tokenizer_file)
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.id_type = id_type = "<u2" if max_id < 2**16 else "<u4"
        self._memo = PerWorker(
            spark,
            (definition, derive_mergeable_ranks(definition)),
            lambda encoder_args: WordCache(
                _WordEncoder(*encoder_args, id_type), pa.large_binary()
            ),
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, concatenated token ids, and per-text offsets into the ids."""
        for rows, word_token_ids, text_offsets in self._memo.get().apply(texts):
            data, word_offsets = flatten(word_token_ids)
            ids = data.view(self.id_type)
            offsets = word_offsets[text_offsets] // ids.itemsize
            yield rows, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class _WordEncoder:
    """Encodes each word to its token ids as raw bytes.

    Words are batched into short phrases, on which the tokenizer libraries are fastest.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int] | None, id_type: str
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._id_type = id_type
        self._tokenizer = Tokenizer.from_str(definition)
        self._ranked = build_tiktoken_encoding(ranks) if ranks else None
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        special_patterns = (
            re.escape(token.content) for token in special_tokens.values()
        )
        self._unusual = re.compile(
            "|".join([f"[^{STABLE_UNICODE_RANGES}]", *special_patterns])
        )
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in special_tokens.items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        is_phrase_start = ~_find_word_boundaries(data)[offsets]
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        phrases = (
            split_by_offsets(data, offsets[is_phrase_start])
            .view(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, phrases)), self._id_type
        )
        return split_by_offsets(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode(self, phrase: str) -> list[int]:
        if self._ranked and not self._unusual.search(phrase):
            return self._ranked.encode_ordinary(phrase)
        return self._tokenizer.encode_batch_fast([phrase], add_special_tokens=False)[
            0
        ].ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word starts over all byte offsets, including the end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary[space_starts] = ~_BEFORE_END_OF_WIDE_SPACE[data[space_starts - 2]]
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_boundary[punctuation_offsets] = _IS_ASCII_LETTER[data[punctuation_offsets - 1]]
    return is_boundary
