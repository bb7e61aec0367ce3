"""Text labels of the market pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def server_label(host: Column | str) -> Column:
    """Shard and replica label of a storage host name.

    The name is split on '-'; when it has at least three parts and the third-
    and second-last are integers s and r, the label is
    'shard<2 if s = 1 else 1>, replica<2 if r = 1 else 1>' (so 'x-0-1-0' gives
    'shard1, replica2').  Any other name is returned unchanged.
    """
    h = _col(host)
    parts = F.split(h, "-")
    shard = F.try_element_at(parts, F.lit(-3)).try_cast("long")
    replica = F.try_element_at(parts, F.lit(-2)).try_cast("long")
    label = F.concat(
        F.lit("shard"), F.when(shard == 1, F.lit("2")).otherwise(F.lit("1")),
        F.lit(", replica"), F.when(replica == 1, F.lit("2")).otherwise(F.lit("1")),
    )
    ok = (F.size(parts) >= 3) & shard.isNotNull() & replica.isNotNull()
    return F.when(ok, label).otherwise(h)


def direction_label(ret: Column | str) -> Column:
    """'positive' for a return of zero or more, else 'negative'."""
    return F.when(_col(ret) >= 0, F.lit("positive")).otherwise(F.lit("negative"))


def aggressor_side(is_buyer_maker: Column | str) -> Column:
    """'sell' when the buyer was the maker (the seller took liquidity), else 'buy'."""
    return F.when(_col(is_buyer_maker), F.lit("sell")).otherwise(F.lit("buy"))
