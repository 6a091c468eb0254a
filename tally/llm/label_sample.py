"""A bounded share of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 10**12


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """The distinct rows of ``labels`` with the smallest hashes of ``id``: about ``max_rows`` at most.

    They are chosen by a threshold on the hash, not by sorting, so their number does not grow with the
    table and they can be broadcast.
    """
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("id"), F.lit(_STEPS)) < int(share * _STEPS)).distinct()
