"""Shared helpers for document operators: text encoding and the document join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build the ``document`` join key, which distinguishes texts with duplicate or null ids."""
    # Match the exact type of stored keys, so that joins need no cast and thus no extra shuffle.
    return (
        struct(doc_id(), xxhash64(text_bytes()))
        .cast(DOCUMENT_KEY_TYPE)
        .alias("document")
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest all columns in a ``row`` struct to avoid name clashes."""
    return documents.select(document_key(), struct("*").alias("row"))


def join_on_document_key(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join the columns of ``annotations``, which has at most one row per ``document``."""
    added_columns = [name for name in annotations.columns if name != "document"]
    keyed_docs = with_document_key(documents.drop(*added_columns))
    # Annotations are far smaller than the texts, and a shuffle hash join avoids sorting the corpus.
    return keyed_docs.join(annotations.hint("shuffle_hash"), "document", "left").select(
        "row.*", *added_columns
    )
