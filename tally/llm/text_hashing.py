"""Words, word shingles and MinHash signatures of many texts at once, as numpy arrays.

Words are maximal runs of bytes other than space and the control characters 9 to 13. All hashes are
64-bit and depend on the words alone, so the same words hash alike in every task. Distinct shingles
of a text are told apart by 48 bits: for a text of 1,000 words, two meet once in 500 million texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BATCH_BYTES = 1_000_000
BATCH_TEXTS = 1 << 16

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SEPARATORS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


@dataclass
class Words:
    """Words of a batch in order; ``doc`` is the index of the text a word belongs to, ``text_end``
    where each text ends in ``data`` (one separator stands between texts)."""

    data: np.ndarray
    text_end: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    hash_slices: Callable[[np.ndarray, np.ndarray], np.ndarray]
    n_docs: int

    def first_and_count(self) -> tuple[np.ndarray, np.ndarray]:
        edges = np.searchsorted(self.doc, np.arange(self.n_docs + 1))
        return edges[:-1], np.diff(edges)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def encoded(text) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def text_batches(texts: Iterable, max_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in batches of about ``max_bytes``, so that a task's
    memory is bounded by the longest text and not by the number of rows."""
    first, size, batch = 0, 0, []
    for text in texts:
        raw = encoded(text)
        if batch and (size + len(raw) > max_bytes or len(batch) == BATCH_TEXTS):
            yield first, batch
            first, size, batch = first + len(batch), 0, []
        batch.append(raw)
        size += len(raw)
    if batch:
        yield first, batch


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    step = 1 << 11
    low = np.full(step, _BASE, np.uint64)
    low[0] = 1
    np.cumprod(low, out=low)
    high = np.full(n // step + 1, pow(_BASE, step, 2**64), np.uint64)
    high[0] = 1
    np.cumprod(high, out=high)
    return np.multiply.outer(high, low).ravel()[:n]


def slice_hasher(data: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes slices [start, end) of ``data``, given ``values`` for the 256 bytes.
    Equal bytes hash alike wherever they stand."""
    power = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:-1], out=prefix[1:])
    shift = np.uint64(pow(_BASE, -len(data), 2**64))
    return lambda start, end: mixed((prefix[end] - prefix[start]) * power[len(data) - start] * shift)


def split_words(raw: list[bytes], lower: bool = False, punctuation: bool = True) -> Words:
    """Words of every text; with ``lower`` the letters A-Z hash like a-z. Without ``punctuation``
    ASCII marks separate words as spaces do."""
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    lengths = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
    gap = np.concatenate(([True], (_SEPARATORS if punctuation else _SEPARATORS | _PUNCTUATION)[data]))
    start = np.flatnonzero(gap[:-1] & ~gap[1:])
    end = np.flatnonzero(~gap[:-1] & gap[1:])
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    ends = np.cumsum(lengths)
    doc = np.repeat(np.arange(len(raw)), np.diff(np.searchsorted(start, ends), prepend=0))
    hashed = slice_hasher(data, values)
    return Words(data, ends - 1, start, end, doc, hashed(start, end), hashed, len(raw))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``k`` words; a text with fewer words gives its whole
    sequence as one shingle, a text without words gives none."""
    first, count = words.first_and_count()
    n = np.where(count > 0, np.maximum(count - k + 1, 1), 0)
    doc = np.repeat(np.arange(words.n_docs), n)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    left = count[doc] - at
    at += first[doc]
    out = np.zeros(len(doc), np.uint64)
    for j in range(k):
        word = words.hash[np.minimum(at + j, len(words.hash) - 1)] if len(doc) else out
        out = out * np.uint64(_BASE) + np.where(j < left, word, np.uint64(0))
    return doc, mixed(out)


def text_keys(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """One number per (text, hash), ordered by text; holds 48 bits of the hash."""
    return (doc.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16))


def distinct_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` without repeats inside a text, sorted by text and hash."""
    doc, h = shingles(words, k)
    key = np.sort(text_keys(doc, h))
    key = key[np.diff(key, prepend=~key[:1]) != 0]
    return (key >> np.uint64(48)).astype(np.int64), key << np.uint64(16)


def minhashes(doc: np.ndarray, h: np.ndarray, n_docs: int, n: int) -> np.ndarray:
    """(texts, n) MinHash values of 16 bits; texts without shingles get zeros."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 2**32, n, dtype=np.uint32)
    out = np.zeros((n_docs, n), np.uint16)
    if len(h):
        at = np.flatnonzero(np.diff(doc, prepend=-1))
        filled = doc[at]
        x = (h >> np.uint64(32)).astype(np.uint32)
        y = np.empty_like(x)
        for i in range(n):
            np.multiply(x, factors[i], out=y)
            np.add(y, offsets[i], out=y)
            least = np.minimum.reduceat(y, at)
            out[filled, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def set_keys(doc: np.ndarray, h: np.ndarray, n_docs: int) -> list[bytes | None]:
    """16 bytes that identify each text's set of shingles; None for an empty set."""
    out: list[bytes | None] = [None] * n_docs
    if len(h):
        at = np.flatnonzero(np.diff(doc, prepend=-1))
        filled = doc[at]
        sums = np.stack([np.add.reduceat(mixed(h ^ np.uint64(s)), at) for s in (0x51ED27, 0xA3C59AC3)], 1)
        for i, key in zip(filled, sums.astype(">u8"), strict=True):
            out[i] = key.tobytes()
    return out
