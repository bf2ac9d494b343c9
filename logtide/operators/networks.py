"""Networks that carry much traffic, from single addresses up to large blocks."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Prefix lengths looked at, longest first, by address family.
IPV4_LENGTHS = (32, 24, 16, 8)
IPV6_LENGTHS = (128, 64, 48, 32)
BITS_PER_DIGIT = 4


@F.pandas_udf(T.StringType())
def address_digits(clients: pd.Series) -> pd.Series:
    """The address as hex digits, 8 for IPv4 and 32 for IPv6; None for anything else.

    All spellings of one IPv6 address give the same digits.  An IPv4 number
    with a leading zero and an address with a zone are not valid.
    """

    def digits(client: str | None) -> str | None:
        try:
            return None if client is None or "%" in client else ipaddress.ip_address(client).packed.hex()
        except ValueError:
            return None

    return clients.map(digits)


def network_text(is_ipv4: Column, prefix: Column, length: Column) -> Column:
    """A network as its lowest address and length: '10.4.0.0/16', or eight groups of four digits for IPv6."""
    low4, low6 = F.rpad(prefix, 8, "0"), F.rpad(prefix, 32, "0")
    dotted = F.concat_ws(".", *[F.conv(F.substring(low4, at, 2), 16, 10) for at in range(1, 9, 2)])
    grouped = F.concat_ws(":", *[F.substring(low6, at, 4) for at in range(1, 33, 4)])
    return F.concat(F.when(is_ipv4, dotted).otherwise(grouped), F.lit("/"), length.cast("string"))


def heavy_hitter_networks(cleansed: DataFrame, percent: int = 1) -> DataFrame:
    """Networks whose rows outside already reported longer networks are at least ``percent`` of all rows.

    Rows without a valid address count only in the total.  Rows are counted
    per address once; each step then sums the networks of one length into
    those of the next shorter one.  Reported networks travel up with the sums:
    as no row is reported twice, there are at most 100 / ``percent`` of them.
    """
    per_client = cleansed.groupBy("client_ip").agg(F.count(F.lit(1)).alias("n"))
    total = per_client.agg(F.sum("n")).scalar()
    digits = address_digits("client_ip")
    networks = (
        per_client.select(digits.alias("prefix"), "n", F.col("n").alias("own"))
        .where(F.col("prefix").isNotNull())
        .select((F.length("prefix") == 8).alias("is_ipv4"), "prefix", "n", "own", F.lit(None).cast("array<struct<network string, n_requests bigint, own_requests bigint>>").alias("reported"))
    )
    for ipv4, ipv6 in zip(IPV4_LENGTHS, IPV6_LENGTHS):
        length = F.when(F.col("is_ipv4"), F.lit(ipv4)).otherwise(F.lit(ipv6))
        summed = networks.groupBy("is_ipv4", F.substring("prefix", F.lit(1), (length / BITS_PER_DIGIT).cast("int")).alias("prefix")).agg(
            F.sum("n").alias("n"), F.sum("own").alias("own"), F.flatten(F.collect_list("reported")).alias("reported")
        )
        heavy = F.col("own") * 100 >= total * percent
        this = F.struct(
            network_text(F.col("is_ipv4"), F.col("prefix"), length).alias("network"),
            F.col("n").alias("n_requests"),
            F.col("own").alias("own_requests"),
        )
        reported = F.when(heavy, F.array_append("reported", this)).otherwise(F.col("reported"))
        networks = summed.select(
            "is_ipv4", "prefix", "n",
            F.when(heavy, F.lit(0)).otherwise(F.col("own")).alias("own"),
            F.when(F.size(reported) > 0, reported).alias("reported"),
        )
    return networks.select(F.inline("reported")).withColumn("own_share", F.col("own_requests") / total)
