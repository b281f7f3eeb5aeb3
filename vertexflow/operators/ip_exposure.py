"""How many addresses the IP rules of database accounts let in.

A rule is a range of whole numbers. An account's ranges, in order of their first address, are
folded into the size of their union by a running maximum of the last address. That
happens within the account's row, so nothing but the latest snapshots is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexflow.operators import policy

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: An IPv4 address, alone or with a prefix length.
READABLE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?:/(3[0-2]|[12]?[0-9]))?\z"

#: First and last addresses of 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE_RANGES = ((0x0A000000, 0x0AFFFFFF), (0xAC100000, 0xAC1FFFFF), (0xC0A80000, 0xC0A8FFFF))


def _range(address: Column) -> Column:
    """First and last address of a readable rule."""
    number = F.lit(0).cast("long")
    for i in range(1, 5):
        number = number * 256 + F.regexp_extract(address, READABLE, i).cast("long")
    prefix = F.regexp_extract(address, READABLE, 5)
    size = F.element_at(F.lit([1 << (32 - n) for n in range(33)]), F.when(prefix == "", 33).otherwise(F.try_to_number(prefix, F.lit("99")).cast("int") + 1)).cast("long")
    first = number - number % size
    return F.struct(first.alias("first"), (first + size - 1).alias("last"))


def _union_size(ranges: Column, first: int, last: int) -> Column:
    """How many numbers from ``first`` to ``last`` lie in any of the ranges, which are in order."""
    start = F.struct(F.lit(-1).cast("long").alias("end"), F.lit(0).cast("long").alias("size"))

    def add(so_far: Column, r: Column) -> Column:
        begin, end = F.greatest(r["first"], F.lit(first)), F.least(r["last"], F.lit(last))
        new = F.greatest(end - F.greatest(so_far["end"], begin - 1), F.lit(0))
        return F.struct(F.greatest(so_far["end"], end).cast("long").alias("end"), (so_far["size"] + new).cast("long").alias("size"))

    return F.aggregate(ranges, start, add)["size"]


def ip_rule_exposure(inventory: DataFrame) -> DataFrame:
    """Per account with IP rules: the addresses its latest snapshot lets in, and those outside private networks.

    A rule is readable if it is an IPv4 address, alone or with a prefix length; all others, null
    and empty ones included, only count as ``unreadable``. Overlapping rules count an address once.
    """
    accounts = policy.latest_snapshots(inventory).filter(F.col("is_account") & F.col("parsed") & (F.size("addresses") > 0))
    readable = F.filter("addresses", lambda a: F.coalesce(a.rlike(READABLE), F.lit(False)))
    ranged = accounts.withColumn("readable", readable).withColumn("ranges", F.array_sort(F.transform("readable", _range)))
    everything = _union_size(F.col("ranges"), 0, (1 << 32) - 1)
    private = sum((_union_size(F.col("ranges"), *r) for r in PRIVATE_RANGES), F.lit(0))
    return ranged.withColumns({"total": everything, "private": private}).select(
        "resource_id", "snapshot_id",
        F.size("addresses").cast("long").alias("rules"), (F.size("addresses") - F.size("readable")).cast("long").alias("unreadable"),
        F.col("total").alias("addresses"), (F.col("total") - F.col("private")).alias("public_addresses"),
    )


# DuckDB statement over a view named resource_inventory: the union of the rules by a window over their ranges.
IP_RULE_EXPOSURE_SQL = rf"""
WITH rules AS ({policy.ACCOUNT_IP_RULES_SQL}),
parts AS (SELECT *, regexp_extract_all(address, '[0-9]+') AS n, coalesce(regexp_matches(address, '{READABLE}'), false) AS ok FROM rules),
sized AS (SELECT *, CAST(pow(2, 32 - coalesce(CAST(n[5] AS INT), 32)) AS BIGINT) AS size,
                 CAST(n[1] AS BIGINT) * 16777216 + CAST(n[2] AS BIGINT) * 65536 + CAST(n[3] AS BIGINT) * 256 + CAST(n[4] AS BIGINT) AS ip
          FROM parts WHERE ok),
nets(a, b) AS (VALUES (0, 4294967295), {', '.join(map(str, PRIVATE_RANGES))}),
clipped AS (SELECT snapshot_id, nets.a, greatest(ip - ip % size, nets.a) AS lo, least(ip - ip % size + size - 1, nets.b) AS hi
            FROM sized, nets WHERE ip - ip % size <= nets.b AND ip - ip % size + size - 1 >= nets.a),
new AS (SELECT snapshot_id, a, greatest(0, hi - greatest(lo - 1, coalesce(max(hi) OVER (
          PARTITION BY snapshot_id, a ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1))) AS n FROM clipped),
total AS (SELECT snapshot_id, CAST(sum(n) FILTER (WHERE a = 0) AS BIGINT) AS t, CAST(sum(CASE WHEN a = 0 THEN n ELSE -n END) AS BIGINT) AS p
          FROM new GROUP BY snapshot_id)
SELECT any_value(resource_id), snapshot_id, count(*), count(*) FILTER (WHERE NOT ok), coalesce(any_value(t), 0), coalesce(any_value(p), 0)
FROM parts LEFT JOIN total USING (snapshot_id) GROUP BY snapshot_id
"""
