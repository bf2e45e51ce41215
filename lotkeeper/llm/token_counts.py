"""Count byte-level BPE tokens without materializing token ids.

The symbols of each pre-token are stored in a linked list, with mergeable pairs in a min-heap ordered
by rank. Each merge removes one symbol, so the token count is the initial symbol count minus the
number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from lotkeeper.llm.arrays import PerWorker, sizes_to_offsets
from lotkeeper.llm.tokenizer import WordCache, read_tokenizer_definition, sanitize_text


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, without a shuffle.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Null or empty text has zero tokens. Rows are counted independently, regardless of ids or
    duplicates.

    Args:
        tokenizer_file: Path to a byte-level BPE tokenizer in the ``tokenizers`` JSON format.
    """
    word_cache = PerWorker(
        documents.sparkSession,
        read_tokenizer_definition(tokenizer_file),
        lambda definition: WordCache(_WordTokenCounter(definition), pa.int64()),
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows, counts, text_offsets in word_cache.get().apply(texts):
            totals[rows] = np.diff(sizes_to_offsets(counts.to_numpy())[text_offsets])
        return pa.array(totals)

    return documents.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


def count_merges(pre_token: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in a pre-token, applying the lowest rank first and leftmost on ties."""
    # Empty sentinels at both ends never form a ranked pair, so no bounds checks are needed.
    symbols = ["", *pre_token, ""]
    prev_links = list(range(-1, len(symbols) - 1))
    next_links = list(range(1, len(symbols) + 1))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := ranks.get((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _WordTokenCounter:
    """Counts the tokens in each word, using ``tokenizers`` only for pre-tokenization."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, words.view(pa.large_string()).to_pylist()), pa.int64()
        )

    def _count(self, word: str) -> int:
        segments = self._special.split(word)
        count = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._pieces(segment):
                count += len(pre_token) - count_merges(pre_token, self._ranks)
        return count
