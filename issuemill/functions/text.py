"""Extract words and issue keys from free text. Searches always scan the full text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.functions.fields import field

# A name is a maximal run of these characters; most issue keys match the stricter pattern.
NAME_PATTERN = "[A-Za-z0-9_-]+"
ISSUE_KEY_PATTERN = "[A-Z][A-Z0-9_]*-[0-9]+"

# Listing a-z first avoids a Unicode category lookup for the most common letters.
_WORD_PATTERN = r"[a-z\p{L}][a-z\p{L}\p{M}]+"


def comment_text() -> Column:
    """Concatenate an issue's comment bodies with newlines so that no match spans two comments."""
    return F.concat_ws("\n", field("comments")["body"])


def discussion_text() -> Column:
    """Concatenate an issue's description and comment bodies with newlines."""
    return F.concat_ws("\n", field("description"), field("comments")["body"])


def matches_fully(text: Column, form: str) -> Column:
    """Check whether the entire text matches the regex `form`."""
    return text.rlike(rf"\A(?:{form})\z")


def names_in(text: Column, form: str = ISSUE_KEY_PATTERN) -> Column:
    """Extract all names matching the regex `form`, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"(?<![\w-]){form}(?![\w-])"), 0)


def extract_names_after(text: Column, phrase: str) -> Column:
    """Extract all names that immediately follow `phrase`, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"\Q{phrase}\E(?=({NAME_PATTERN}))"), 1)


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase words of two or more letters in any script; never null."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)


def words(text: Column) -> Column:
    """Return the distinct words in the text."""
    return F.array_distinct(extract_words(text))
