"""Data-quality checks: metrics that must be zero, computed in one pass per table.

Two kinds of check exist:

``RowCheck``
    counts the rows where a predicate is true (NULL is not true).
``GrainCheck``
    counts the key values (NULL is one value) held by more than one row.

``check_metrics`` fuses all checks of a table into a single grouped
aggregate: rows are grouped by the grain key with per-key counts of each
predicate, then summed. Partial aggregation keeps a hot key cheap, and an empty
table yields 0 for every metric.

``evaluate_checks`` runs the fused plan and, should it fail, evaluates the
checks one by one so that a broken check fails alone with a NULL metric. For
tables that it is told are large, it counts repeated keys by their hashes first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripweave.operators.repeats import repeated_key_count

# From so many rows on, shuffling every key costs more than a first pass over their hashes.
LARGE_ROWS = 50_000_000


@dataclass(frozen=True)
class RowCheck:
    name: str
    table: str
    predicate: Callable[[], Column]
    key: str | None = None


@dataclass(frozen=True)
class GrainCheck:
    name: str
    table: str
    key: str


Check = RowCheck | GrainCheck

METRIC_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("metric_value", LongType())]
)
RESULT_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
        StructField("metric_value", LongType()),
        StructField("expected_value", LongType()),
        StructField("error", StringType()),
    ]
)


def row_metric(check: RowCheck) -> Column:
    """The check's metric as an aggregate, which can also be observed while a table is written."""
    return F.count_if(F.coalesce(check.predicate(), F.lit(False))).alias(check.name)


def _table_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check of one table: ``name, metric_value``."""
    rows = [c for c in checks if isinstance(c, RowCheck)]
    grains = [c for c in checks if isinstance(c, GrainCheck)]
    row_aggs = [row_metric(c) for c in rows]
    if grains:
        key = grains[0].key
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"), *row_aggs)
        totals = per_key.agg(
            *[F.coalesce(F.sum(c.name), F.lit(0)).cast("long").alias(c.name) for c in rows],
            *[F.count_if(F.col("__rows") > 1).alias(c.name) for c in grains if c.key == key],
        )
        others = [c for c in grains if c.key != key]
    else:
        totals = df.agg(*row_aggs)
        others = []
    named = [c.name for c in checks if c not in others]
    metrics = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("long").alias("metric_value")) for n in named])
        ).alias("m")
    ).select("m.name", "m.metric_value")
    for extra in others:
        metrics = metrics.unionByName(_table_metrics(df, [extra]))
    return metrics


def check_metrics(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """``name, metric_value`` for every check, one fused aggregate per table."""
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = [_table_metrics(tables[t], cs) for t, cs in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(metrics: DataFrame) -> DataFrame:
    """Adds ``status``: pass when the metric is 0, else fail (a NULL metric fails)."""
    return metrics.withColumn(
        "status", F.when(F.col("metric_value") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def evaluate_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    row_counts: Mapping[str, int] | None = None,
    large_rows: int = LARGE_ROWS,
    observed: Mapping[str, int] | None = None,
) -> DataFrame:
    """Evaluated check results (``RESULT_SCHEMA``), one row per check, in check order.

    The fused plan runs first; if it raises, every check runs on its own and a
    check that still raises fails with a NULL metric and its error text.
    ``row_counts`` gives the sizes of stored tables, as far as they are known;
    results don't depend on it. ``observed`` holds metrics by check name that were
    taken while the tables were written; those checks read no rows again.
    """
    sizes = row_counts or {}
    by_hash = [c for c in checks if isinstance(c, GrainCheck) and sizes.get(c.table, 0) >= large_rows]
    known = {c.name: observed[c.name] for c in checks if c.name in (observed or {})}
    open_checks = [c for c in checks if c.name not in known]
    fused = [c for c in open_checks if c not in by_hash]
    values: dict[str, int | None] = dict(known)
    errors: dict[str, str] = {}

    def metric_of(c: Check) -> int:
        if c in by_hash:
            return repeated_key_count(tables[c.table], c.key, sizes[c.table])
        row = check_metrics(tables, [c]).first()
        return row["metric_value"] if row else 0

    try:
        if fused:
            values |= {r["name"]: r["metric_value"] for r in check_metrics(tables, fused).collect()}
        values |= {c.name: metric_of(c) for c in open_checks if c in by_hash}
    except Exception:
        for c in open_checks:
            try:
                values[c.name] = metric_of(c)
            except Exception as exc:
                values[c.name] = None
                errors[c.name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    results = []
    for c in checks:
        metric = values.get(c.name)
        failed = c.name in errors
        results.append(
            (
                c.name,
                "pass" if metric == 0 and not failed else "fail",
                result_message(c, metric),
                metric,
                0,
                errors.get(c.name),
            )
        )
    return spark.createDataFrame(results, RESULT_SCHEMA)


def result_message(check: Check, metric: int | None) -> str:
    """What was counted, where, and how many."""
    counted = f"values of {check.key} held by several rows" if isinstance(check, GrainCheck) else "rows at fault"
    return f"{check.table}: {'unknown number of' if metric is None else metric} {counted}"


def violation_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """The rows behind each metric: ``check_name, record_key, row_count``.

    A row check lists each offending row with count 1 (keyed by its ``key``);
    a grain check lists each repeated key with its row count. Per check the
    number of rows returned equals its metric.
    """
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        rows = [c for c in checks if c.table == table and isinstance(c, RowCheck)]
        if rows:
            # One pass: every row is exploded into the checks that it fails.
            failed = [
                F.when(
                    c.predicate(),
                    F.struct(
                        F.lit(c.name).alias("check_name"),
                        (F.col(c.key) if c.key else F.lit(None)).cast("string").alias("record_key"),
                    ),
                )
                for c in rows
            ]
            found = df.select(F.explode(F.array_compact(F.array(*failed))).alias("v"))
            parts.append(found.select("v.check_name", "v.record_key", F.lit(1).cast("long").alias("row_count")))
        for c in checks:
            if c.table == table and isinstance(c, GrainCheck):
                repeated = df.groupBy(c.key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
                parts.append(repeated.select(F.lit(c.name).alias("check_name"), F.col(c.key).cast("string").alias("record_key"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
