"""Helpers for the text that servers and kernels report."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    length,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    translate,
    when,
)


def quoted(name: str) -> str:
    """A column name as it is written in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """A string as it is written in SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(texts: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, texts))})"


def stripped(text: Column | str) -> Column:
    """Without surrounding ASCII white space; `trim` would remove spaces only."""
    return btrim(text, lit(whitespace))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and everything else unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def parse_unsigned_long(text: Column) -> Column:
    """The value of 1 to 18 ASCII digits; null for any other text."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def collect_ordered_list(item: Column | str, *order: Column | str) -> Column:
    """Aggregate: a group's items as an array, sorted by `order`. Null items keep their place."""
    item = col(item) if isinstance(item, str) else item
    return sort_array(collect_list(struct(*order, item.alias("item"))))["item"]
