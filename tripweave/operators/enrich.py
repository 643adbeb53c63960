"""Dimension lookups: left joins that add prefixed dimension columns to a fact table.

A dimension is broadcast only after an action proves it has at most
``max_broadcast_rows`` rows; the check reads at most that many rows plus one,
so it stays cheap even when a "small" table has grown. Larger dimensions fall
back to a shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def guarded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Left-join ``dimension`` on ``fact_key = dim_key`` and add ``columns`` (dimension name -> new name).

    A NULL key never matches, and a key with several dimension rows yields one
    output row per match, as a plain left join does. ``small`` passes an
    already proven size check; without it the dimension is counted here.
    """
    probe = f"__lookup_{fact_key}"
    side = dimension.select(
        F.col(dim_key).alias(probe), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    if small is None:
        small = has_at_most(dimension, max_broadcast_rows)
    side = F.broadcast(side) if small else side
    return facts.join(side, facts[fact_key] == side[probe], "left").drop(probe)
