"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = 1_000_000


def labelled_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows if there are at most ``max_rows``, else about so many, chosen by a hash of the key."""
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(GRAIN)) < GRAIN * max_rows // total)
