"""Bounded samples of labelled rows, drawn by a hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def bounded_sample(rows: DataFrame, id_column: str, stratum: str, rows_per_stratum: int) -> DataFrame:
    """About ``rows_per_stratum`` rows of each value of ``stratum`` (all, where there are fewer).

    The strata are classes to learn, so they are few and their counts fit the driver.
    The same rows are drawn on every run, and never more than half as many again as asked for.
    """
    counts = {r[0]: r[1] for r in rows.filter(F.col(stratum).isNotNull()).groupBy(stratum).count().collect()}
    place = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(_BUCKETS))
    share: Column = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(stratum) == F.lit(value), F.lit(int(min(1.0, rows_per_stratum / n) * _BUCKETS))).otherwise(share)
    return rows.filter(place < share).limit(len(counts) * rows_per_stratum * 3 // 2)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
