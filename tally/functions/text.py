"""Text column expressions: punctuation removal, tokenizers and white-space trimming.

Python's ``str.split()`` and ``str.strip()`` treat 29 Unicode characters as white space. Java's
``\\s`` and Spark's ``trim`` see fewer of them, so the class is spelled out here: the ASCII
controls tab to carriage return, the four information separators U+001C-U+001F, next line U+0085
and every Unicode space separator (``\\p{Z}``: space, no-break space, the en/em spaces, line and
paragraph separators, ideographic space and the rest).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, and a run of non-white-space characters (a word).
WHITESPACE = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]"
NON_WHITESPACE_RUN = r"[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct}).
ASCII_PUNCTUATION = r"\p{Punct}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks; other characters, non-ASCII marks included, stay."""
    return F.regexp_replace(_col(c), ASCII_PUNCTUATION, "")


def split_whitespace(c: Column | str) -> Column:
    """Split at runs of Unicode white space with no empty tokens, like Python's ``str.split()``."""
    return F.regexp_extract_all(_col(c), F.lit(NON_WHITESPACE_RUN), 0)


def split_single_space(c: Column | str) -> Column:
    """Split at every single space and keep empty tokens; tabs and newlines do not split."""
    return F.split(_col(c), " ", -1)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip()``."""
    return F.regexp_replace(_col(c), rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def words(c: Column | str, lower: bool = False) -> Column:
    """Words of a text: punctuation deleted, optionally lower-cased, split at white space."""
    cleaned = strip_punctuation(c)
    if lower:
        cleaned = F.lower(cleaned)
    return split_whitespace(cleaned)


def field_from_end(c: Column | str, separator: str, index: int) -> Column:
    """Split at every literal ``separator`` and take a field counted from the end (-1 is the
    last). NULL when the text has too few fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.try_element_at(F.split(_col(c), pattern, -1), F.lit(index))


def field_count(c: Column | str, separator: str) -> Column:
    """Number of fields after splitting at every literal ``separator``."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.size(F.split(_col(c), pattern, -1))
