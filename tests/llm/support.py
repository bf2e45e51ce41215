"""Small test corpora and helpers. All text is synthetic."""

import os
import random
from collections import Counter
from functools import cache

from tokenizers import Tokenizer

from lotkeeper.llm.tokenizer import DEFAULT_TOKENIZER

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "ñu", "vor", "ist", "an", "po"]

# Column names that operators add or use internally, including case variants and one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "document",
        "hits",
        "more",
        "spans",
        "n_hit",
        "fingerprint",
        "root",
        "N_TOKENS",
    ),
    *(
        "piece",
        "group",
        "offset",
        "removed",
        "kept",
        "start",
        "lines",
        "n_dropped",
        "key",
    ),
    *(
        "score",
        "label",
        "draw",
        "slot",
        "shard",
        "rank",
        "_rank",
        "host",
        "verdict",
        "a.b",
    ),
]


def generate_text(num_words, seed):
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with null ids and texts, empty and very long texts, and duplicate rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\n"),
        (None, generate_text(60, "no id")),
        (None, None),
        *[(904, generate_text(70, "repeated row"))] * 2,
        (905, generate_text(50, "one text")),
        (905, generate_text(50, "another text")),
        (906, generate_text(40_000, "very long")),
        (907, "x" * 70_000),
        (-908, "İstanbul ÀÉ 漢字\u00a0 \u3000 😀\x00\x1f end\r\n<|endoftext|> it's"),
    ]


def documents(spark, rows, partitions=3):
    """Create a ``doc_id, text`` DataFrame with at most ``partitions`` partitions."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df):
    """Add string columns whose names could collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def to_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def library_ids(text):
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
