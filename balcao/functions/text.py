"""Normalisation and tokenisation of free-text fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from balcao import policy


def strip_honorific(name: Column, titles: Sequence[str] = policy.HONORIFICS) -> Column:
    """Remove one leading title, matched case-sensitively, and the whitespace after it."""
    title_pattern = "|".join(map(re.escape, titles))
    return regexp_replace(name, rf"^(?:{title_pattern})\s+", "")


def person_name(name: Column, titles: Sequence[str] = policy.HONORIFICS) -> Column:
    """Format a name for display: strip the title, trim spaces and capitalise each word."""
    return initcap(trim(strip_honorific(name, titles)))


def words(text: Column) -> Column:
    """Tokenise text in any script into lowercase words, in order; null gives an empty array."""
    lowercase_text = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{M}]+"), 0)
