"""Counts over whole texts that quality filters and models work with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text_columns import with_text_columns
from tally.llm.text_hashing import Words, split_words, text_keys

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_punctuation",
)
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_BYTES = np.arange(256)
_HELD = {
    "word_chars": ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32]) & ((_BYTES & 0xC0) != 0x80),
    "n_symbols": np.isin(_BYTES, list(SYMBOLS)),
    "n_capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "n_digits": (_BYTES >= 48) & (_BYTES <= 57),
    "n_punctuation": np.isin(_BYTES, list(b".,;:!?'\"()-")),
}


def _repeated(key: np.ndarray) -> np.ndarray:
    """Which values of ``key`` occur more than once."""
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(key), bool)
    return twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key


def _kinds(key: np.ndarray, n: int) -> np.ndarray:
    """Distinct values per text of keys made by ``text_keys``."""
    ordered = np.sort(key)
    ordered = ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
    return np.bincount((ordered >> np.uint64(48)).astype(np.int64), minlength=n)


def count_texts(words: Words) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text in a batch."""
    n, data, doc = words.n_docs, words.data, words.doc
    first, count = words.first_and_count()

    text_start = np.concatenate(([0], words.text_end[:-1] + 1))
    held = {name: np.add.reduceat(kind[data], text_start, dtype=np.int64) for name, kind in _HELD.items()}
    line_end = np.sort(np.concatenate((np.flatnonzero(data == 10), words.text_end)))
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    filled = np.diff(np.searchsorted(words.start, line_end), prepend=0) > 0
    line_end, line_start = line_end[filled], line_start[filled]
    line_doc = np.searchsorted(words.text_end, line_start)
    lines = text_keys(line_doc, words.hash_slices(line_start, line_end))

    at = np.flatnonzero(np.arange(len(doc)) + WINDOW <= (first + count)[doc]) if len(doc) else np.zeros(0, int)
    window = np.zeros(len(at), np.uint64)
    for j in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + words.hash[at + j]
    at = at[_repeated(text_keys(doc[at], window))]
    cover = np.bincount(at, minlength=len(doc) + 1)[: len(doc) + 1] - np.bincount(at + WINDOW, minlength=len(doc) + 1)[: len(doc) + 1]
    n_lines = np.bincount(line_doc, minlength=n)
    return held | {
        "n_words": count,
        "n_dup_lines": n_lines - _kinds(lines, n),
        "n_repeat_words": np.bincount(doc[np.cumsum(cover)[:-1] > 0], minlength=n),
        "n_lines": n_lines,
        "n_distinct_words": _kinds(text_keys(doc, words.hash), n),
    }


def text_statistics(texts: DataFrame) -> DataFrame:
    """(text, ...) -> (..., counts): whole-text counts, all zero for a NULL text.

    Words are runs of characters other than space and the control characters 9 to 13. n_dup_lines
    counts lines with a word that equal an earlier line; n_repeat_words the words inside any run of
    five words that occurs twice or more in the text.
    """

    def count(raw: list[bytes]) -> tuple[dict, None]:
        found = count_texts(split_words(raw))
        return {name: found[name] for name in COUNTS}, None

    return with_text_columns(texts, count, ", ".join(f"{name} long" for name in COUNTS))


def ratios() -> dict[str, F.Column]:
    """Features independent of a text's length, from the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "words_per_line": F.log1p(F.col("n_words") / lines),
        "distinct_share": F.col("n_distinct_words") / words,
        "capital_share": F.col("n_capitals") / chars,
        "digit_share": F.col("n_digits") / chars,
        "punctuation_share": F.col("n_punctuation") / chars,
    }
