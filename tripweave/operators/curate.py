"""Latest-version selection and the clean/reject split for keyed feeds.

Feeds repeat a key for every new version of a record. The current version of a
key is its newest row under a *newest-first* column order, with NULLs last.
Three shapes of the same ranking are offered:

``latest_per_key``
    One row per key with its newest version, computed by an aggregate. The
    partial (map-side) aggregation reduces even a key that holds a third of
    all rows to one row per input partition before the shuffle.

``flag_latest``
    Every row with an ``is_latest`` flag. The winner of each key is found with
    the same aggregate and joined back on a per-row id, so the join is hashed
    on an evenly spread value instead of on the (possibly skewed) key.

``rank_versions``
    Every row with its full position among its key's versions, for callers
    that need the rank itself. It needs a window over the key.

Fully tied rows are ordered by a row id so the ranking is total: every row is
either the winner or not, and a clean/reject split built from one ranking
always puts each input row in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_ID = "_row_id"
IS_LATEST = "_is_latest"


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Attach a per-row id.

    Apply it directly on a file scan: the id depends only on the scan's split
    layout and row position, so a recomputed partition (after a lost executor)
    gets the same ids again.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def newest_first_key(order: Sequence[str], tiebreak: Sequence[str] = ()) -> Column:
    """A struct whose maximum is the newest row: descending, NULLs last.

    Structs compare field by field with NULL below any value, so the maximum
    prefers a present value, then the larger one, exactly as
    ``ORDER BY c DESC NULLS LAST`` does.
    """
    return F.struct(*[F.col(c) for c in [*order, *tiebreak]])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreak: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """One row per key (NULL is a key): the newest version, plus its version count.

    Columns keep ``df``'s order. ``tiebreak`` columns settle rows tied on
    ``order``, then the remaining columns do.
    """
    # Columns after the version order only matter between tied rows, so the newest
    # row is the maximum of one struct that holds every column once.
    first = [*order, *tiebreak]
    payload = [*first, *(c for c in df.columns if c not in keys and c not in first)]
    aggs = [F.max(newest_first_key(payload)).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col("_winner").getField(c).alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def flag_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreak: Sequence[str] = (),
    row_id: str = ROW_ID,
    flag: str = IS_LATEST,
) -> DataFrame:
    """Every row of ``df`` with a boolean ``flag`` that is true for its key's newest row.

    ``df`` must carry a unique ``row_id`` (see ``with_row_id``), which settles
    whatever ``order`` and ``tiebreak`` leave tied. The winners are a
    one-column set of row ids joined back on that id.
    """
    winners = (
        df.groupBy(*keys)
        .agg(F.max(newest_first_key(order, [*tiebreak, row_id])).getField(row_id).alias(row_id))
        .select(row_id, F.lit(True).alias(flag))
    )
    return df.join(winners, on=row_id, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank_as: str = "version_rank",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Every row of ``df`` with its 1-based position among its key's versions, newest first."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *tiebreak]])
    return df.withColumn(rank_as, F.row_number().over(window).cast("long"))


def rank_versions_by_slice(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    slice_of: Column,
    rank_as: str = "version_rank",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """``rank_versions`` for one key column, parallel within a key.

    ``slice_of`` cuts the range of the first ``order`` column into slices, such
    as hours; it must grow with that column and be NULL where it is. A row's
    rank is its position within its key's slice plus the key's rows in newer
    slices, so a key that holds a large share of all rows is ranked by as many
    tasks as it has slices. Only counts are needed of the other slices.
    """
    sliced = df.withColumn("_slice", slice_of)
    newer = Window.partitionBy("_key").orderBy(F.col("_of").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_of"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", "_of", F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("_before"))
    )
    ranked = rank_versions(sliced, [key, "_slice"], order, "_within", tiebreak)
    return ranked.join(before, F.col(key).eqNullSafe(F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_of"))).select(
        *df.columns, (F.col("_before") + F.col("_within")).cast("long").alias(rank_as)
    )


def clean_rows(flagged: DataFrame, reason: str, flag: str = IS_LATEST) -> DataFrame:
    """Rows that are their key's newest version and break no rule."""
    return flagged.where(F.col(flag) & F.col(reason).isNull())


def reject_rows(
    flagged: DataFrame,
    reason: str,
    reject_as: str = "reject_reason",
    superseded_code: str = "duplicate_not_latest",
    flag: str = IS_LATEST,
) -> DataFrame:
    """All other rows, each with one reason: superseded versions first, then the row's own rule."""
    return flagged.withColumn(
        reject_as,
        F.when(~F.col(flag), F.lit(superseded_code)).otherwise(F.col(reason)),
    ).where(F.col(reject_as).isNotNull())
