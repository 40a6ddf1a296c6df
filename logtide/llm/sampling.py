"""Learning samples of bounded size, and the fixed split between learning and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from, by a checksum of the id (null: never)."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 3 == 1


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows (all, if there are fewer), chosen by a hash of ``key``: the same ones every time."""
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
    return df.where(place <= F.lit(int(min(1.0, size / max(1, df.count())) * (1 << 30))))
