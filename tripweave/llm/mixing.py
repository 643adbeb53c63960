"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give r times its words asks for r copies of each of its
documents. The whole part is taken outright; the fractional parts are rounded in
pairs: words of expected copies move from one document to the other, in a random
direction that keeps both expectations, until one of the two needs a whole number
of copies. The source's total stays the same all the while. Groups of documents
are rounded side by side and each leaves at most one undecided document, which
meets those of other groups on the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.operators.enrich import guarded_broadcast
from tripweave.sources.catalog import read_table

# Weights given to the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3

# Documents rounded within one group; also the fan-in of the reduction tree.
GROUP_ROWS = 2_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, n, target`` from one row per source with ``source, source_size, n``.

    The targets share out all words by weight, but none exceeds ``max_copies``
    times its source: target = min(cap, level * weight), where the level makes
    them add up. Sources are ranked by cap per weight; the level is the first
    one that no remaining source reaches.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    weighted = sizes.select("*", weight.alias("weight"), (F.col("source_size") * float(max_copies)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped_before) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    levels = weighted.withColumn("level", level)
    reached = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))
    return levels.withColumn("level", F.first(reached, ignorenulls=True).over(everything)).select(
        "source", "source_size", "n", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def round_group(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Round the fractions ``part`` of one group; the last undecided row keeps its fraction unless ``last``.

    Long documents come first, so that shorter ones are left to balance them.
    Random choices follow from the rows' own hashes, so reruns agree.
    """
    rows = rows.sort_values(["size", "mark"], ascending=False, kind="stable").reset_index(drop=True)
    draws = np.random.default_rng(int(rows["mark"].iloc[0]) & 0xFFFFFFFF).random(len(rows) + 1).tolist()
    part, size = rows["part"].tolist(), rows["size"].tolist()
    open_row = None
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if size[i] == 0:
            part[i] = float(draws[i] < part[i])
            continue
        if open_row is None:
            open_row = i
            continue
        a, b = open_row, i
        to_a = min((1 - part[a]) * size[a], part[b] * size[b])
        to_b = min(part[a] * size[a], (1 - part[b]) * size[b])
        moved = to_a if draws[i] * (to_a + to_b) < to_b else -to_b
        part[a], part[b] = (_settled(part[a] + moved / size[a]), _settled(part[b] - moved / size[b]))
        open_row = next((j for j in (a, b) if 0 < part[j] < 1), None)
    if last and open_row is not None:
        # The source's last fraction goes to the nearer side, and documents that fit make up for it.
        owed = (part[open_row] - round(part[open_row])) * size[open_row]
        part[open_row] = float(round(part[open_row]))
        for i in range(len(part)):
            if i != open_row and 0 < size[i] <= abs(owed) and part[i] == float(owed < 0):
                part[i] = 1 - part[i]
                owed -= size[i] if part[i] else -size[i]
    rows["part"] = part
    return rows


def _settled(part: float) -> float:
    nearest = round(part)
    return float(nearest) if abs(part - nearest) < 1e-9 else part


def mixture(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    group_rows: int = GROUP_ROWS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` per row: how often the mix takes each document.

    NULL texts have no words; NULL is a source of its own. Sources without
    words have target 0 and give nothing. Repeated rows are documents of their
    own. Columns in ``carried`` follow the others, to tell such rows apart; the
    rest are ignored.
    """
    # Rows that share an id, or have none, are spread by their texts.
    mark = F.xxhash64("doc_id", "text").alias("mark")
    sized = materialized(documents.select("doc_id", *carried, "source", word_count(F.col("text")).alias("size"), mark), "mixture")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = materialized(source_targets(sources, weights, max_copies), "mixture")
    groups = F.ceil(F.col("n") / group_rows)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    whole = F.floor(F.col("rate") + 1e-9)
    side = guarded_broadcast(targets.withColumnRenamed("source", "named"))
    level = (
        sized.join(side, F.col("source").eqNullSafe(F.col("named")))
        .withColumns({"rate": rate, "groups": groups})
        .select(
            "doc_id", *carried, "source", "size", "source_size", "target", "mark", "groups",
            whole.cast("long").alias("whole"), F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("part"),
            F.pmod(F.xxhash64("mark", "size"), F.col("groups")).alias("grp"),
        )
    )
    schema = level.schema
    done = []
    while True:
        # Sources that fit into one group are finished on this level.
        def rounded(rows: pd.DataFrame) -> pd.DataFrame:
            return round_group(rows, last=bool(rows["groups"].iloc[0] <= 1))

        rows = materialized(level.groupBy("source", "grp").applyInPandas(rounded, schema), "mixture")
        undecided = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(rows.where(~undecided))
        if rows.where(undecided).isEmpty():
            break
        level = rows.where(undecided).withColumns(
            {"groups": F.ceil(F.col("groups") / group_rows), "grp": F.floor(F.col("grp") / group_rows)}
        )
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part").cast("long")).alias("copies"), *carried
    )


def mixture_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted training mix takes from every document, next to its source's size and target."""
    return mixture(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
