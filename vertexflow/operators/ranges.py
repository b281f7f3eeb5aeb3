"""Running results within keys of any size.

A plain window over a key sorts all rows of that key in one task. Here the rows are dealt to
ranges in the order of key and sort columns, so a key with many rows covers several ranges.
Windows run within a range, and what a key's earlier ranges add up to is carried over to the
later ones. Only the first key of a range can have begun before it (and only the last can go on
after it), so there are never more carried rows than ranges, and joining them back needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir

RANGE = "__range"


@dataclass(frozen=True)
class RangedRows:
    """Rows with the number of their range; ranges follow the order of ``key`` and ``order``."""

    rows: DataFrame
    key: list[str]
    order: list[str]

    @property
    def window(self) -> WindowSpec:
        """The rows of a key within one range, in order."""
        return Window.partitionBy(RANGE, *self.key).orderBy(*self.order)

    def carry(self, backwards: bool = False, **carried: tuple[Column, Callable[[str], Column]]) -> RangedRows:
        """Add columns that hold what a key's rows in earlier ranges amount to; null if there are none.

        Each is given as an aggregate over the rows of a range and the function that combines
        such results, for instance ``rows=(F.count("*"), F.sum)``. ``F.last`` takes the nearest range's.
        With ``backwards``, later ranges are carried to the earlier ones.
        """
        each = self.rows.groupBy(RANGE, *self.key).agg(*[total.alias(name) for name, (total, _) in carried.items()])
        in_turn = Window.partitionBy(*self.key).orderBy(F.desc(RANGE) if backwards else F.asc(RANGE))
        before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
        continued = each.select(
            F.col(RANGE).alias("__in"),
            *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(self.key)],
            F.row_number().over(in_turn).alias("__nth"),
            *[combine(name).over(before).alias(name) for name, (_, combine) in carried.items()],
        ).filter("__nth > 1").drop("__nth")
        same = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(self.key)]
        joined = self.rows.join(F.broadcast(continued), reduce(Column.__and__, same, F.col(RANGE) == F.col("__in")), "left")
        return replace(self, rows=joined.select(*self.rows.columns, *carried))


def in_ranges(spark: SparkSession, rows: DataFrame, key: list[str], order: list[str]) -> RangedRows:
    """Deal ``rows`` to as many ranges as the session has shuffle partitions, and store them.

    Columns are ordered ascending, nulls first. Rows that are equal in all of them share a range.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ranges")
    dealt = rows.repartitionByRange(n, *key, *order).withColumn(RANGE, F.spark_partition_id())
    dealt.write.parquet(path)
    return RangedRows(spark.read.schema(dealt.schema).parquet(path), key, order)
