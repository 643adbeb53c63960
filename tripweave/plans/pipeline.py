"""The whole flow as one Spark application: profile, land, load, transform, gate.

``transform`` rebuilds the six staging tables and the mart from the raw
tables. Each fact feed is ranked once; the ranked rows are persisted and both
halves of its clean/reject split are written from them. The mart is then built
from the *stored* clean tables, which cuts the lineage back to the raw scans.
The row checks of the clean tables are counted while these are written, so the
gate only has to look for repeated keys.

``run_all`` runs the five steps in order, stops at the first failure and
appends one ledger row per step plus a ``run-all`` row, whatever happens. It
then audits the run's ledger rows and leaves the outcome as its evidence report.
``resume_run`` finishes a run that stopped early or only landed its sources.

A run's reports name the table versions that its steps wrote, and later steps read
exactly those. Runs that overlap, or one that is resumed after another, thus never
build on each other's tables.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.key_sets import KeySet
from tripweave.operators.quality import RowCheck, row_metric
from tripweave.operators.tables import TableStore, path_exists, upsert
from tripweave.plans import mart, staging
from tripweave.plans.audit import FAIL, PASS, PENDING, audit_runs
from tripweave.plans.checks import STAGING_CHECKS, QualityGateError, quality_gate, read_report, write_report
from tripweave.plans.steps import RUN_ALL_STEP, STEP_ORDER
from tripweave.session import fresh_workspace, run_concurrently
from tripweave.sources.catalog import REQUIRED_SOURCES
from tripweave.sources.ingest import LandingError, land_run, load_raw, new_run_id, profile_sources, scan_sources, verify_copies

STAGING = "staging"
MART = "mart"
RAW = "raw"
MART_TABLE = "booking_enriched"
REPLACE = "replace"
UPSERT = "upsert"

# What a run covers: all steps, or only those that land the sources.
FULL = "full"
LANDING = "landing"
STEPS_OF_SCOPE = {FULL: STEP_ORDER, LANDING: STEP_ORDER[:2]}

# Reports that name the table versions of a step.
REPORTS_OF_TABLES = {"load-raw": "raw_table_manifest", "transform": "transform_report"}

# The report that keeps what a run was asked to do.
RUN_REQUEST = "run_request"

TRANSFORM_REPORT_SCHEMA = "layer string, table_name string, row_count long"
LEDGER_SCHEMA = (
    "run_key string, scope string, seq int, step string, report_ok boolean, run_id string, "
    "reported_count long, item_count long, status string, error string, executed_order array<string>"
)
COPY_SCHEMA = "layer string, dataset string, row_count long, missing_rows long, extra_rows long, status string"
STEPS_SCHEMA = "step string, seq int, status string, reported_count long, item_count long"


class MissingRawTablesError(RuntimeError):
    """The transform needs raw tables that are not there."""


def transform(
    spark: SparkSession,
    raw: dict[str, DataFrame | None],
    store: TableStore,
    mode: str = REPLACE,
    rejected_at: datetime | None = None,
    metrics: dict[str, int] | None = None,
) -> DataFrame:
    """Build and store the staging tables and the mart; return ``layer, table_name, row_count``.

    The row checks of the clean tables are counted during the writes and added to ``metrics``.
    """
    missing = sorted(s.dataset for s in REQUIRED_SOURCES if raw.get(s.dataset) is None)
    if missing:
        raise MissingRawTablesError("raw tables missing: " + ", ".join(missing))
    stamp = F.lit(rejected_at or datetime.now(timezone.utc)).cast("timestamp")
    metrics = {} if metrics is None else metrics

    def split(spec) -> list[tuple[str, str, int]]:
        # Both halves of the split read the flagged rows.
        flagged = staging.flagged_table(raw[spec.name], spec).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            row_checks = [row_metric(c) for c in STAGING_CHECKS if isinstance(c, RowCheck) and c.table == f"{spec.name}_clean"]
            observed = store.replace_observed(STAGING, f"{spec.name}_clean", staging.split_clean(flagged, spec), *row_checks)
            clean_rows = int(observed.pop("rows"))
            metrics.update(observed)
            reject_rows = store.replace(STAGING, f"{spec.name}_reject", staging.split_reject(flagged, spec, stamp))
        finally:
            flagged.unpersist()
        return [(STAGING, f"{spec.name}_clean", clean_rows), (STAGING, f"{spec.name}_reject", reject_rows)]

    # The four staging builds are independent Spark jobs and run side by side.
    built = run_concurrently(
        {
            "provider": lambda: [(STAGING, "provider_clean", store.replace(STAGING, "provider_clean", staging.provider_clean(raw["provider"])))],
            "airport": lambda: [
                (
                    STAGING,
                    "airport_reference_clean",
                    store.replace(STAGING, "airport_reference_clean", staging.airport_reference_clean(raw["airport_reference"])),
                )
            ],
            "booking": lambda: split(staging.BOOKING),
            "search": lambda: split(staging.SEARCH),
        }
    )
    report: list[tuple[str, str, int]] = [row for name in ("provider", "airport", "booking", "search") for row in built[name]]

    def store_table(layer: str, table: str, df: DataFrame) -> None:
        report.append((layer, table, store.replace(layer, table, df)))

    clean = {t: store.read(STAGING, t) for t in ("booking_clean", "search_clean", "provider_clean", "airport_reference_clean")}
    rows = {table: count for _, table, count in report}
    if rows["search_clean"] >= staging.MANY_ROWS:
        # Few searches lead to a booking; only those are shuffled to the bookings.
        booked = KeySet.of(clean["booking_clean"].select("request_id"), rows["booking_clean"])
        clean["search_clean"] = booked.likely(clean["search_clean"], "request_id")
    fresh_mart = mart.booking_enriched_from(clean)
    if mode == UPSERT:
        merged = upsert(store, MART, MART_TABLE, fresh_mart, mart.MART_KEY, mart_schema(spark))
        report.append((MART, MART_TABLE, merged))
    else:
        store_table(MART, MART_TABLE, fresh_mart)
    return spark.createDataFrame(report, TRANSFORM_REPORT_SCHEMA)


def mart_schema(spark: SparkSession):
    return spark.createDataFrame([], mart.MART_DDL).schema


def stored_raw(store: TableStore) -> dict[str, DataFrame | None]:
    return {s.dataset: store.read(RAW, s.dataset) if store.exists(RAW, s.dataset) else None for s in REQUIRED_SOURCES}


def stored_checked_tables(store: TableStore) -> dict[str, DataFrame | None]:
    def read(layer: str, table: str) -> DataFrame | None:
        return store.read(layer, table) if store.exists(layer, table) else None

    return {
        "booking_clean": read(STAGING, "booking_clean"),
        "search_clean": read(STAGING, "search_clean"),
        "booking_enriched": read(MART, MART_TABLE),
    }


class UnknownRunError(RuntimeError):
    """No run with the given id is in the ledger."""


def run_all(
    spark: SparkSession,
    source_dir: str,
    root: str,
    mode: str = REPLACE,
    run_key: str | None = None,
    scope: str = FULL,
) -> DataFrame:
    """Run every step of ``scope`` once under ``root`` and return ``step, seq, status, reported_count, item_count``.

    Layout under ``root``: ``landing/<run_id>/``, the table store (``raw``,
    ``staging``, ``mart``), ``reports/<run_id>/`` and the ``ledger`` table.
    A rerun replaces every raw, staging and mart table, so a completed rerun
    leaves the tables an uninterrupted run would. A run of scope ``landing``
    ends once the sources are landed; ``resume_run`` finishes it.
    """
    run_id = new_run_id()
    while path_exists(spark, _report_dir(root, run_id)):  # another run began in this second
        time.sleep(0.1)
        run_id = new_run_id()
    write_report(spark, _report_dir(root, run_id), RUN_REQUEST, {"source_dir": source_dir, "mode": mode})
    return _run_steps(spark, source_dir, root, run_id, mode, scope, {}, run_key)


def resume_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Finish a run that stopped early or only landed its sources; returns the rows of ``run_all`` for what ran.

    Starts at the first step that never ended ok and keeps the run's id, sources
    and mode. Tables that it wrote before and another run has replaced since
    become the newest again, but for a merged mart, where that would undo the
    merges of others. The ledger gets the whole run under a new key: the steps
    done before as they were recorded, then those of this call. A finished run
    is left as it is. Fails on an unknown id, writing nothing.
    """
    ledger_path = posixpath.join(root, "ledger")
    if not path_exists(spark, ledger_path):
        raise UnknownRunError(f"no run is recorded under {root}")
    recorded = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("run_id") == run_id).collect()
    if not recorded:
        raise UnknownRunError(f"unknown run id: {run_id}")
    ended_ok = {r["step"]: r for r in recorded if r["status"] == "ok"}
    done = {}
    for step in STEP_ORDER:
        if step not in ended_ok:
            break
        r = ended_ok[step]
        done[step] = (step, r["seq"], "ok", r["reported_count"], r["item_count"], None, r["report_ok"])
    if len(done) == len(STEP_ORDER):
        return spark.createDataFrame([], STEPS_SCHEMA)
    request = read_report(spark, _report_dir(root, run_id), RUN_REQUEST)
    return _run_steps(spark, request["source_dir"], root, run_id, request["mode"], FULL, done, None, resumed=True)


def _report_dir(root: str, run_id: str) -> str:
    return posixpath.join(root, "reports", run_id)


def _run_steps(
    spark: SparkSession, source_dir: str, root: str, run_id: str, mode: str, scope: str, done: dict[str, tuple],
    run_key: str | None, resumed: bool = False,
) -> DataFrame:
    """Run the steps of ``scope`` that are not ``done``, then record and audit the run."""
    landing_root = posixpath.join(root, "landing")
    run_key = run_key or f"{run_id}-{uuid.uuid4().hex[:8]}"
    report_dir = _report_dir(root, run_id)
    pins = {}
    for report in [report for step, report in REPORTS_OF_TABLES.items() if step in done]:
        pins |= read_report(spark, report_dir, report)["versions"]
    store = TableStore(spark, root, pins)
    for name in list(pins):
        if mode == REPLACE or not name.startswith(MART):
            store.publish_again(*name.split("."))

    def tables_report(rows):
        return {"run_id": run_id, "tables": [r.asDict() for r in rows], "versions": dict(pins)}

    def do_profile():
        rows = profile_sources(spark, source_dir)
        write_report(spark, report_dir, "profile_summary", {"sources": [r.asDict() for r in rows.collect()]})
        return None, None

    def do_land():
        # An earlier call may have landed part of the sources, so a resumed run lands them in a folder of its own.
        folder = f"{run_id}-{uuid.uuid4().hex[:8]}" if resumed else run_id
        manifest = [r.asDict() for r in land_run(spark, source_dir, landing_root, run_id, folder).collect()]
        write_report(spark, report_dir, "extract_upload_manifest", {"run_id": run_id, "files": manifest})
        return None, None

    def do_load():
        manifest = read_report(spark, report_dir, "extract_upload_manifest")["files"]
        loaded = load_raw(spark, manifest, landing_root, store).collect()
        write_report(spark, report_dir, "raw_table_manifest", tables_report(loaded))
        return len(manifest), len(loaded)

    def do_transform():
        metrics: dict[str, int] = {}
        rows = transform(spark, stored_raw(store), store, mode, metrics=metrics).collect()
        write_report(spark, report_dir, "transform_report", tables_report(rows) | {"row_checks": metrics})
        return 7, len(rows)

    def do_dq():
        stored = read_report(spark, report_dir, "transform_report")
        counts = {t["table_name"]: t["row_count"] for t in stored["tables"]}
        # A run that was transformed by an earlier version of this library has no metrics in its report.
        quality_gate(spark, stored_checked_tables(store), report_dir, row_counts=counts, observed=stored.get("row_checks"))
        return None, None

    actions = dict(zip(STEP_ORDER, (do_profile, do_land, do_load, do_transform, do_dq)))
    steps: list[tuple] = list(done.values())
    failed = False
    for seq, step in enumerate(STEPS_OF_SCOPE[scope], start=1):
        if step in done:
            continue
        try:
            reported, items = actions[step]()
            steps.append((step, seq, "ok", reported, items, None, True))
        except QualityGateError as exc:
            steps.append((step, seq, "failed", None, None, str(exc), True))
            failed = True
        except Exception as exc:
            steps.append((step, seq, "failed", None, None, str(exc).splitlines()[0] if str(exc) else type(exc).__name__, False))
            failed = True
        if failed:
            break
    executed = [s[0] for s in steps]
    steps.append((RUN_ALL_STEP, len(STEP_ORDER) + 1, "failed" if failed else "ok", None, None, None, True))
    ledger = spark.createDataFrame(
        [
            (run_key, scope, seq, step, ok, run_id, reported, items, status, error, executed if step == RUN_ALL_STEP else None)
            for step, seq, status, reported, items, error, ok in steps
        ],
        LEDGER_SCHEMA,
    )
    ledger.coalesce(1).write.mode("append").parquet(posixpath.join(root, "ledger"))
    evidence = [r.asDict() for r in audit_runs(ledger).select("check_name", "status").collect()]
    counts = {status: sum(r["status"] == status for r in evidence) for status in (FAIL, PENDING, PASS)}
    write_report(
        spark, report_dir, "run_evidence",
        {"run_id": run_id, "status": next((s for s in (FAIL, PENDING) if counts[s]), PASS), "checks": evidence, "counts": counts},
    )
    return spark.createDataFrame([s[:5] for s in steps if s[0] not in done], STEPS_SCHEMA)


# -------------------------------------------------------------- query jobs


def transform_replace_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store all staging tables and the mart from the source tables; return the report."""
    store = TableStore(spark, fresh_workspace(spark, "transform"))
    return transform(spark, scan_sources(spark, source_dir), store, REPLACE)


def profile_sources_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the four source datasets and write the profile report."""
    rows = profile_sources(spark, source_dir)
    write_report(spark, fresh_workspace(spark, "profile"), "profile_summary", {"sources": [r.asDict() for r in rows.collect()]})
    return rows


def land_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every source dataset under a new run directory, write the landing manifest and return it."""
    root = fresh_workspace(spark, "landing")
    manifest = land_run(spark, source_dir, root)
    write_report(spark, root, "extract_upload_manifest", {"files": [r.asDict() for r in manifest.collect()]})
    return manifest.drop("byte_size", "checksum")


def load_raw_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land one run, load its datasets as the raw tables, write the load report and return it."""
    root = fresh_workspace(spark, "load")
    landing_root = posixpath.join(root, "landing")
    manifest = [r.asDict() for r in land_run(spark, source_dir, landing_root).collect()]
    loaded = load_raw(spark, manifest, landing_root, TableStore(spark, root))
    write_report(spark, root, "raw_table_manifest", {"tables": [r.asDict() for r in loaded.collect()]})
    return loaded


def verified_load(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land the sources, load the raw tables, and compare both with the sources row by row.

    Returns ``layer, dataset, row_count, missing_rows, extra_rows, status`` and
    leaves it as the report ``landing_check``. If a landed copy differs, the
    report is written and the job fails before it replaces any raw table.
    """
    landing_root, store = posixpath.join(root, "landing"), TableStore(spark, root, {})
    manifest = [r.asDict() for r in land_run(spark, source_dir, landing_root).collect()]
    write_report(spark, root, "extract_upload_manifest", {"files": manifest})
    return check_and_load(spark, scan_sources(spark, source_dir), manifest, landing_root, store, root)


def check_and_load(
    spark: SparkSession, sources: dict[str, DataFrame], manifest: list[dict], landing_root: str, store: TableStore, report_dir: str
) -> DataFrame:
    """The comparison and loading of ``verified_load`` for sources that were landed before."""
    landed = {m["dataset"]: spark.read.parquet(posixpath.join(landing_root, m["landing_path"])) for m in manifest}
    checked = verify_copies(sources, manifest, "landing", landed)
    write_report(spark, report_dir, "landing_check", {"copies": checked})
    differing = sorted(c["dataset"] for c in checked if c["status"] != "ok")
    if differing:
        raise LandingError("landed rows differ from the source: " + ", ".join(differing))
    load_raw(spark, manifest, landing_root, store)
    checked += verify_copies(sources, manifest, RAW, {m["dataset"]: store.read(RAW, m["dataset"]) for m in manifest})
    write_report(spark, report_dir, "landing_check", {"copies": checked})
    columns = [c.split()[0] for c in COPY_SCHEMA.split(", ")]
    return spark.createDataFrame([[c[name] for name in columns] for c in checked], COPY_SCHEMA)


def verify_landing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and load all sources in a fresh workspace and prove that no row was lost, added or changed on the way."""
    return verified_load(spark, source_dir, fresh_workspace(spark, "verified-load"))


def _stored(layer: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace a stored table with ``rows`` and return it as stored."""
    store = TableStore(rows.sparkSession, fresh_workspace(rows.sparkSession, "tables"))
    store.replace(layer, table, rows)
    return store.read(layer, table)


def store_provider_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored provider dimension."""
    return _stored(STAGING, "provider_clean", staging.provider_clean_query(spark, source_dir))


def store_airport_reference_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored airport dimension."""
    return _stored(STAGING, "airport_reference_clean", staging.airport_reference_clean_query(spark, source_dir))


def store_booking_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored clean bookings."""
    return _stored(STAGING, "booking_clean", staging.booking_clean_query(spark, source_dir))


def store_booking_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored booking rejects."""
    return _stored(STAGING, "booking_reject", staging.booking_reject_query(spark, source_dir))


def store_search_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored clean searches."""
    return _stored(STAGING, "search_clean", staging.search_clean_query(spark, source_dir))


def store_search_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored search rejects."""
    return _stored(STAGING, "search_reject", staging.search_reject_query(spark, source_dir))


def store_booking_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored booking mart."""
    return _stored(MART, MART_TABLE, mart.booking_enriched_query(spark, source_dir))


def run_with_evidence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole flow once in a fresh workspace; return the run's audit checks from its evidence report."""
    root = fresh_workspace(spark, "runs")
    run_all(spark, source_dir, root)
    run_id = spark.read.parquet(posixpath.join(root, "ledger")).select("run_id").first()[0]
    evidence = read_report(spark, posixpath.join(root, "reports", run_id), "run_evidence")
    return spark.createDataFrame([(c["check_name"], c["status"]) for c in evidence["checks"]], "check_name string, status string")


def run_all_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole flow once in a fresh workspace; return one row per step."""
    return run_all(spark, source_dir, fresh_workspace(spark, "runs"))


def resume_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources in one call and finish the same run in a second one; return the steps of both."""
    root = fresh_workspace(spark, "runs")
    landed = run_all(spark, source_dir, root, scope=LANDING)
    run_id = spark.read.parquet(posixpath.join(root, "ledger")).select("run_id").first()[0]
    finished = resume_run(spark, root, run_id)
    calls = [rows.select(F.lit(call).alias("call"), "step", "seq", "status") for call, rows in ((1, landed), (2, finished))]
    return calls[0].unionByName(calls[1]).where(F.col("step") != RUN_ALL_STEP)
