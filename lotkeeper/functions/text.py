"""Product name normalization and staff-facing messages."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    try_element_at,
)

from lotkeeper.rules import ALERT_MESSAGE_TEMPLATE, RESPONSE_MESSAGES

# Spanish letters with diacritics and their ASCII equivalents, used for sorting and matching.
_ACCENTED_CHARS = "áéíóúüñ"
_UNACCENTED_CHARS = "aeiouun"


def sort_key(name: str | Column) -> Column:
    """Normalize a name for sorting: lowercase it and strip accents."""
    return translate(lower(name), _ACCENTED_CHARS, _UNACCENTED_CHARS)


def match_key(name: str | Column) -> Column:
    """Normalize a name for matching: lowercase it, strip accents, and trim and collapse spaces."""
    return trim(regexp_replace(sort_key(name), " {2,}", " "))


def alert_message(name: Column, quantity: Column) -> Column:
    """Build a product's low-stock alert message, without truncation; null if the name is null."""
    values = {"name": name, "quantity": quantity.cast("string")}
    parts = []
    for text, placeholder, _, _ in Formatter().parse(ALERT_MESSAGE_TEMPLATE):
        parts += [lit(text), values[placeholder]]
    return concat(*parts)


def build_response_message(outcome_col: str = "outcome") -> Column:
    """Look up a sale request's response message; null for outcomes where the call itself fails."""
    message_map = create_map(
        *(lit(text) for pair in RESPONSE_MESSAGES.items() for text in pair)
    )
    return try_element_at(message_map, outcome_col)
