"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of their
vectors, each rotated by its place; a text is the sum over its runs. The sum over all texts of a
language is its prototype, and a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text_columns import with_text_columns

DIMENSIONS = 1024
BATCH_LETTERS, BATCH_TEXTS = 400_000, 2_000
# Kinds of letter runs, and counts of them over all texts of a batch, that are held at once.
SLICE_RUNS, SLICE_COUNTS = 1 << 14, 4_000_000
UNKNOWN = "und"


def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The random vector of a character; 0 stands for a gap between words."""
    return np.random.default_rng([17, code]).integers(0, 2, dimensions, np.int8) * np.int8(2) - np.int8(1)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first and number of the run's kind, kinds x 3 characters) of every three-letter run.

    Letters count in lower case. Anything between words is one gap, also before the first and after
    the last word.
    """
    joined = " " + " ".join(texts) + " "
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.flatnonzero(np.bincount(code))
    letters = np.array([c for c in present if chr(c).isalpha()], np.int64)
    number = np.zeros(int(present[-1]) + 1, np.int64)
    number[letters] = np.arange(1, len(letters) + 1)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    text = np.append(text, len(texts))
    symbol = number[code]
    kept = np.flatnonzero((symbol > 0) | (np.append(1, symbol[:-1]) > 0))
    symbol, text = symbol[kept], text[kept]
    base = len(letters) + 1
    kind = (symbol[:-2] * base + symbol[1:-1]) * base + symbol[2:]
    owner = text[1:-1]
    inside = symbol[1:-1] > 0
    kind, owner = kind[inside], owner[inside]
    if base**3 <= 1 << 24:
        seen = np.bincount(kind, minlength=1) > 0
        kinds, index = np.flatnonzero(seen), (np.cumsum(seen) - 1)[kind] if len(kind) else kind
    else:
        kinds, index = np.unique(kind, return_inverse=True)
    codes = np.append(0, letters)
    return owner, index, codes[np.stack([kinds // base**2, kinds // base % base, kinds % base], 1)]


def bundle_runs(owner: np.ndarray, index: np.ndarray, runs: np.ndarray, n_owners: int, dimensions: int) -> np.ndarray:
    """(owners, dimensions): the sum of each owner's run vectors. A run binds its letters: each is
    rotated by its place, then they are multiplied.

    Kinds of runs are taken in slices, so that memory does not grow with their number.
    """
    codes, number = np.unique(runs, return_inverse=True)
    letters = np.stack([letter_vector(int(c), dimensions) for c in codes]) if len(codes) else np.zeros((0, dimensions), np.int8)
    a, b, c = number.reshape(-1, 3).T
    width = max(1, min(SLICE_RUNS, SLICE_COUNTS // max(n_owners, 1)))
    if len(runs) > width:
        order = np.argsort(index, kind="stable")
        owner, index = owner[order], index[order]
    out = np.zeros((n_owners, dimensions), np.float32)
    for first in range(0, len(runs), width):
        part = slice(first, min(first + width, len(runs)))
        size = part.stop - first
        at = slice(*np.searchsorted(index, [first, part.stop])) if len(runs) > width else slice(None)
        counts = np.bincount(owner[at] * size + index[at] - first, minlength=n_owners * size).reshape(n_owners, size)
        vectors = np.roll(letters, 2, 1)[a[part]] * np.roll(letters, 1, 1)[b[part]] * letters[c[part]]
        out += counts.astype(np.float32) @ vectors.astype(np.float32)
    return out


def _batches(texts: Iterable) -> Iterator[tuple[slice, list[str]]]:
    """Lower-case texts in batches of about ``BATCH_LETTERS`` and of ``BATCH_TEXTS`` at most."""
    texts = [t.lower() if isinstance(t, str) else "" for t in texts]
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and (size + len(t) > BATCH_LETTERS or i - first == BATCH_TEXTS):
            yield slice(first, i), texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if texts:
        yield slice(first, len(texts)), texts[first:]


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """(text, lang) -> the unit-length sum of the text vectors of each language, over all rows. Sums
    are made in the tasks; the driver gets one vector per language."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            lang = pdf["lang"].to_numpy()
            for rows, texts in _batches(pdf["text"]):
                owner, index, runs = letter_runs(texts)
                names, of = np.unique(lang[rows].astype(str), return_inverse=True)
                sums = bundle_runs(of[owner], index, runs, len(names), dimensions)
                for name, v in zip(names, sums, strict=True):
                    total[name] = total.get(name, 0) + v.astype(float)
        for name, v in total.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(dimensions), "value": v})

    sums = labelled.where("lang is not null and text is not null").select("lang", "text").mapInPandas(bundle, "lang string, place int, value double")
    table = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for name, part in table.groupby("lang"):
        v = part.sort_values("place")["value"].to_numpy()
        if np.linalg.norm(v) > 0:
            out[name] = (v / np.linalg.norm(v)).astype(np.float32)
    return out


def identify_language(texts: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(text, ...) -> (..., lang_pred, score): the language with the nearest prototype and the cosine
    to it, 0 at least. A NULL text, one without letters, or no prototypes at all give ``und`` and 0.
    Columns named lang_pred or score are replaced. Ties go to the first language by name."""
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names], 1) if names else np.zeros((DIMENSIONS, 0), np.float32)

    def identify(raw: list[bytes]) -> tuple[dict, None]:
        preds, scores = [], []
        for _, batch in _batches([r.decode("utf-8", "replace") for r in raw]):
            owner, index, runs = letter_runs(batch)
            vectors = bundle_runs(owner, index, runs, len(batch), len(matrix))
            size = np.linalg.norm(vectors, axis=1)
            found = (size > 0) & bool(names)
            cosine = vectors @ matrix / np.maximum(size, 1e-9)[:, None]
            best = cosine.argmax(1) if names else np.zeros(len(batch), int)
            preds += [names[b] if f else UNKNOWN for b, f in zip(best, found, strict=True)]
            scores.append(np.where(found, cosine.max(1, initial=0).clip(0, 1), 0).astype(float))
        return {"lang_pred": preds, "score": np.concatenate(scores)}, None

    return with_text_columns(texts.drop("lang_pred", "score"), identify, "lang_pred string, score double")
