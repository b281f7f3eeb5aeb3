"""Tell rows that cannot name any of many ids from those that may, without a shuffle of the rows.

Where a set of ids is too large to send to every task, a bit map of their hashes still is not. Rows that miss it
surely name none of the ids and can stay where they are; only the others need an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one row of the map, as ``bitmap_construct_agg`` makes them.
_PAGE = 8 * 4096
#: The whole map takes 32 MB at most. With more than 8 million ids more rows pass it in vain.
_MOST_PAGES = 2**13
_BITS_AN_ID = 32


def split_by_ids(rows: DataFrame, columns: list[str], ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may hold one of ``ids`` in one of ``columns``, and those that surely do not.

    ``ids`` has one column of the same type; nulls match nothing. About 3 % of other ids pass as well.
    """
    known = ids.toDF("id").filter("id IS NOT NULL").select(F.xxhash64("id").alias("hash")).checkpoint()
    pages = min(_MOST_PAGES, 1 << (known.count() * _BITS_AN_ID // _PAGE).bit_length())

    def page_and_bit(hashed: Column) -> tuple[Column, Column]:
        place = F.pmod(hashed, F.lit(pages * _PAGE))
        return (place / _PAGE).cast("int"), (place % _PAGE).cast("int")

    page, bit = page_and_bit(F.col("hash"))
    bits = (
        known.select(page.alias("__page"), bit.alias("at")).repartition("__page")
        .groupBy("__page").agg(F.bitmap_construct_agg("at").alias("__bits")).checkpoint()
    )
    marked = rows
    for i, c in enumerate(columns):
        side = bits.select(F.col("__page").alias(f"__page_{i}"), F.col("__bits").alias(f"__bits_{i}"))
        marked = marked.join(F.broadcast(side), page_and_bit(F.xxhash64(c))[0] == F.col(f"__page_{i}"), "left")

    def hit(i: int, c: str) -> Column:
        at = page_and_bit(F.xxhash64(c))[1]
        byte = F.conv(F.hex(F.substring(F.col(f"__bits_{i}"), F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.col(c).isNotNull() & F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))

    may = reduce(Column.__or__, [hit(i, c) for i, c in enumerate(columns)])
    return marked.filter(may).select(*rows.columns), marked.filter(~may).select(*rows.columns)
