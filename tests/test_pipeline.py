import os
import posixpath

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.operators.tables import TableStore
from tripweave.plans import audit, audit_sql, mart_changes, mart_changes_sql, pipeline
from tripweave.sources import ingest
from tripweave.sources.catalog import read_table


def test_source_scan_fails_once_naming_all_missing(spark, scratch_dir, sf001):
    # A folder holding only two of the four required files.
    for name in ("provider", "booking"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(posixpath.join(scratch_dir, f"{name}.parquet"))
    with pytest.raises(ingest.MissingSourcesError) as err:
        ingest.source_scan(spark, scratch_dir)
    assert str(err.value).endswith("airport_reference.parquet, flight_search.parquet")


def test_source_scan_counts_rows(spark, sf001):
    got = {r["file_name"]: (r["dataset"], r["row_count"]) for r in ingest.source_scan(spark, sf001).collect()}
    assert got["flight_search.parquet"] == ("search", spark.read.parquet(f"{sf001}/flight_search.parquet").count())
    assert set(got) == {"airport_reference.parquet", "booking.parquet", "flight_search.parquet", "provider.parquet"}


def test_classify_sources_maps_known_and_unknown_files(spark, sf001):
    got = {r["file_name"]: (r["dataset"], r["domain"]) for r in ingest.classify_sources(spark, sf001).collect()}
    assert got["flight_search.parquet"] == ("search", "fact")
    assert got["airport_reference.parquet"] == ("airport_reference", "reference")
    assert got["mart_prior.parquet"] == ("mart_prior", "unknown")
    assert len(got) == len([n for n in os.listdir(sf001) if n.endswith(".parquet")])


def test_profile_lists_leaf_columns(spark, sf001):
    rows = {r["dataset"]: r for r in ingest.profile_sources(spark, sf001).collect()}
    search = rows["search"]
    assert search["column_count"] == 19
    assert search["columns"][-3:] == ["cheapest_price", "flight_count", "currency"]
    assert [r["file_name"] for r in ingest.profile_sources(spark, sf001).collect()] == sorted(
        ["airport_reference.parquet", "booking.parquet", "flight_search.parquet", "provider.parquet"]
    )


def test_rows_are_counted_from_footers(spark, sf001):
    path = posixpath.join(sf001, "flight_search.parquet")
    stored = spark.read.parquet(path)
    counted = ingest.stored_rows(spark, path, stored.schema)
    assert "PushedAggregation: [COUNT(*)]" in counted._jdf.queryExecution().toString()
    assert counted.first()[0] == stored.count()
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_land_then_load_preserves_rows_and_refuses_reuse(spark, scratch_dir, sf001):
    landing = posixpath.join(scratch_dir, "landing")
    manifest = [r.asDict() for r in ingest.land_run(spark, sf001, landing, "20260101T000000Z").collect()]
    assert {m["landing_path"] for m in manifest} >= {"20260101T000000Z/search/flight_search.parquet"}
    with pytest.raises(ingest.LandingError):
        ingest.land_run(spark, sf001, landing, "20260101T000000Z")
    store = TableStore(spark, posixpath.join(scratch_dir, "store"))
    loaded = {r["dataset"]: r["rows_loaded"] for r in ingest.load_raw(spark, manifest, landing, store).collect()}
    for m in manifest:
        assert loaded[m["dataset"]] == m["row_count"]
        src = read_table(spark, sf001, m["file_name"][: -len(".parquet")])
        assert store.read("raw", m["dataset"]).exceptAll(src).count() == 0
    with pytest.raises(ingest.LandingError):
        ingest.load_raw(spark, [], landing, store)


def test_transform_laws_and_rerun(spark, scratch_dir, sf001):
    store = TableStore(spark, scratch_dir)
    raw = ingest.scan_sources(spark, sf001)
    first = {r["table_name"]: (r["layer"], r["row_count"]) for r in pipeline.transform(spark, raw, store).collect()}
    assert len(first) == 7 and first["booking_enriched"][0] == "mart"
    assert first["booking_clean"][1] + first["booking_reject"][1] == raw["booking"].count()
    assert first["search_clean"][1] + first["search_reject"][1] == raw["search"].count()
    clean = store.read("staging", "booking_clean")
    second = {r["table_name"]: r["row_count"] for r in pipeline.transform(spark, raw, store).collect()}
    assert second == {k: v[1] for k, v in first.items()}
    assert store.read("staging", "booking_clean").exceptAll(clean).count() == 0
    with pytest.raises(pipeline.MissingRawTablesError):
        pipeline.transform(spark, {**raw, "provider": None}, store)


def test_run_all_records_every_step(spark, scratch_dir, sf001):
    steps = {r["step"]: r for r in pipeline.run_all(spark, sf001, scratch_dir).collect()}
    assert [s for s in pipeline.STEP_ORDER if s in steps] == list(pipeline.STEP_ORDER)
    assert steps["load-raw"]["reported_count"] == 4 and steps["load-raw"]["item_count"] == 4
    assert steps["transform"]["reported_count"] == 7 and steps["transform"]["item_count"] == 7
    # The dirty feed fails the gate: a failed dq step, not a crash of the run.
    assert steps["dq"]["status"] == "failed" and steps["run-all"]["status"] == "failed"
    ledger = spark.read.parquet(posixpath.join(scratch_dir, "ledger"))
    assert ledger.count() == 6
    summary = audit.audit_summary(ledger).first()
    assert summary["fail_count"] == 1 and summary["pass_count"] == 10


@pytest.mark.parametrize(
    "query,sql",
    [
        (audit.audit_runs_query, audit_sql.AUDIT_RUNS_SQL),
        (audit.audit_summary_query, audit_sql.AUDIT_SUMMARY_SQL),
        (audit.runs_to_resume_query, audit_sql.RUNS_TO_RESUME_SQL),
        (audit.quality_gate_history_query, audit_sql.QUALITY_GATE_HISTORY_SQL),
        (mart_changes.upsert_preview_query, mart_changes_sql.UPSERT_PREVIEW_SQL),
        (mart_changes.mart_diff_query, mart_changes_sql.MART_DIFF_SQL),
        (audit.reports_present_query, audit_sql.REPORTS_PRESENT_SQL),
        (audit.step_order_query, audit_sql.STEP_ORDER_SQL),
        (audit.run_id_consistency_query, audit_sql.RUN_ID_CONSISTENCY_SQL),
        (audit.step_count_consistency_query, audit_sql.STEP_COUNT_CONSISTENCY_SQL),
        (audit.quality_status_query, audit_sql.QUALITY_STATUS_SQL),
    ],
    ids=[
        "audit_runs", "audit_summary", "runs_to_resume", "quality_gate_history", "upsert_preview", "mart_diff",
        "reports_present", "step_order", "run_id_consistency", "step_count_consistency", "quality_status",
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_and_mart_change_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_audit_marks_landing_runs_pending(spark):
    ledger = spark.createDataFrame(
        [
            ("r1", "landing", 1, "profile", True, "20260101T000000Z", None, None, "ok", None, None),
            ("r1", "landing", 2, "extract-upload", True, "20260101T000000Z", None, None, "ok", None, None),
            ("r1", "landing", 6, "run-all", True, "20260101T000000Z", None, None, "ok", None, ["profile", "extract-upload"]),
        ],
        pipeline.LEDGER_SCHEMA,
    )
    statuses = {r["check_name"]: r["status"] for r in audit.audit_runs(ledger).collect()}
    assert statuses["run_all_step_order_consistency"] == "pass"
    assert statuses["dq_overall_status_pass"] == "pending"
    assert audit.audit_summary(ledger).first()["overall_status"] == "pending"
    assert audit.runs_to_resume(ledger).count() == 0


def test_run_all_stops_at_first_failure_and_still_records(spark, scratch_dir, sf001):
    # A source folder missing two of the four required files.
    source = posixpath.join(scratch_dir, "source")
    for name in ("provider", "booking"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(posixpath.join(source, f"{name}.parquet"))
    root = posixpath.join(scratch_dir, "run")
    steps = [(r["step"], r["seq"], r["status"]) for r in pipeline.run_all(spark, source, root).collect()]
    assert steps == [("profile", 1, "failed"), ("run-all", 6, "failed")]
    ledger = spark.read.parquet(posixpath.join(root, "ledger"))
    row = ledger.where("step = 'profile'").first()
    assert "airport_reference.parquet, flight_search.parquet" in row["error"]
    assert ledger.where("step = 'run-all'").first()["executed_order"] == ["profile"]
    assert {r["resume_step"] for r in audit.runs_to_resume(ledger).collect()} == {"profile"}


def test_classify_files_matches_names_exactly(spark):
    names = spark.createDataFrame(
        [("booking.parquet",), ("Booking.parquet",), ("flight_search.parquet",), ("events.2026.parquet",), ("notes",)],
        "file_name string",
    )
    got = {r["file_name"]: (r["dataset"], r["domain"]) for r in ingest.classify_files(names).collect()}
    assert got == {
        "booking.parquet": ("booking", "fact"),
        "Booking.parquet": ("Booking", "unknown"),
        "flight_search.parquet": ("search", "fact"),
        "events.2026.parquet": ("events.2026", "unknown"),
        "notes": ("notes", "unknown"),
    }


def test_queries_leave_their_table_and_reports(spark, sf001):
    from tripweave.plans import pipeline, staging
    from tripweave.plans.checks import read_report

    stored = pipeline.store_booking_clean(spark, sf001)
    assert "booking_clean" in stored.inputFiles()[0]
    assert stored.count() == staging.booking_clean_query(spark, sf001).count()
    before = _reports(spark)
    landed, loaded = pipeline.land_run_query(spark, sf001).count(), pipeline.load_raw_query(spark, sf001).count()
    new = {name: folder for folder, name in _reports(spark) - before}
    assert len(read_report(spark, new["extract_upload_manifest"], "extract_upload_manifest")["files"]) == landed
    assert len(read_report(spark, new["raw_table_manifest"], "raw_table_manifest")["tables"]) == loaded


def _reports(spark):
    import pathlib

    from tripweave.session import workspace

    root = pathlib.Path(workspace(spark).removeprefix("file:"))
    return {(str(p.parent), p.stem) for p in root.rglob("*_manifest.json")}


def test_a_run_leaves_its_evidence(spark, sf001):
    from tripweave.plans.audit import CHECK_NAMES
    from tripweave.plans.pipeline import run_with_evidence_query

    got = {r["check_name"]: r["status"] for r in run_with_evidence_query(spark, sf001).collect()}
    assert set(got) == set(CHECK_NAMES)
    assert {status for name, status in got.items() if name != "dq_overall_status_pass"} == {"pass"}


@pytest.fixture(scope="module")
def uninterrupted(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("uninterrupted"))
    pipeline.run_all(spark, sf001, root)
    return TableStore(spark, root)


@pytest.mark.parametrize("stopped_after", [0, 1, 2, 3, 4])
def test_a_resumed_run_ends_like_an_uninterrupted_one(spark, scratch_dir, sf001, monkeypatch, uninterrupted, stopped_after):
    parted = posixpath.join(scratch_dir, "parted")
    # The step after the last good one fails in the first call.
    name = ["profile_sources", "land_run", "load_raw", "transform", "quality_gate"][stopped_after]
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, name, lambda *_: 1 / 0)
        first = pipeline.run_all(spark, sf001, parted).collect()
    assert [r["status"] for r in first] == ["ok"] * stopped_after + ["failed"] * 2
    run_id = spark.read.parquet(posixpath.join(parted, "ledger")).first()["run_id"]
    second = [r["step"] for r in pipeline.resume_run(spark, parted, run_id).collect()]
    assert second == [*pipeline.STEP_ORDER[stopped_after:], "run-all"]
    other = TableStore(spark, parted)
    for layer, table in [("raw", "search"), ("staging", "search_clean"), ("staging", "booking_clean"), ("mart", "booking_enriched")]:
        a, b = uninterrupted.read(layer, table), other.read(layer, table)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
    ledger = spark.read.parquet(posixpath.join(parted, "ledger"))
    assert ledger.select("run_id").distinct().count() == 1
    # Only the gate, which the data fail, is left to resume under the key of the second call.
    assert {r["resume_step"] for r in audit.runs_to_resume(ledger).collect()} == {pipeline.STEP_ORDER[stopped_after], "dq"}


def test_landing_runs_are_finished_from_what_they_landed(spark, scratch_dir, sf001):
    steps = [(r["call"], r["step"], r["seq"], r["status"]) for r in pipeline.resume_run_query(spark, sf001).collect()]
    assert sorted(steps) == [
        (1, "extract-upload", 2, "ok"), (1, "profile", 1, "ok"), (2, "dq", 5, "failed"), (2, "load-raw", 3, "ok"), (2, "transform", 4, "ok"),
    ]
    with pytest.raises(pipeline.UnknownRunError):
        pipeline.resume_run(spark, scratch_dir, "20260101T000000Z")
    assert os.listdir(scratch_dir) == []


@pytest.mark.parametrize("stopped_step", ["transform", "quality_gate"])
def test_a_resumed_run_keeps_its_rows_though_another_ran_meanwhile(
    spark, scratch_dir, sf001, odd, monkeypatch, uninterrupted, stopped_step
):
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, stopped_step, lambda *_: 1 / 0)
        pipeline.run_all(spark, sf001, scratch_dir)
    run_id = spark.read.parquet(posixpath.join(scratch_dir, "ledger")).first()["run_id"]
    pipeline.run_all(spark, odd, scratch_dir)
    other = TableStore(spark, scratch_dir)
    assert other.read("staging", "booking_clean").count() != uninterrupted.read("staging", "booking_clean").count()
    pipeline.resume_run(spark, scratch_dir, run_id)
    for layer, table in [("raw", "booking"), ("staging", "search_clean"), ("staging", "booking_clean"), ("mart", "booking_enriched")]:
        a, b = uninterrupted.read(layer, table), other.read(layer, table)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_copies_of_all_sources_are_proven_equal(spark, odd):
    got = pipeline.verify_landing_query(spark, odd).collect()
    assert {(r["layer"], r["dataset"]) for r in got} == {(a, s.dataset) for a in ("landing", "raw") for s in ingest.REQUIRED_SOURCES}
    assert {(r["missing_rows"], r["extra_rows"], r["status"]) for r in got} == {(0, 0, "ok")}
    counts = {r["dataset"]: r["row_count"] for r in got}
    assert counts["search"] == read_table(spark, odd, "flight_search").count()


def test_loading_refuses_a_landed_copy_with_one_changed_value(spark, scratch_dir, sf001):
    landing, store = posixpath.join(scratch_dir, "landing"), TableStore(spark, scratch_dir)
    manifest = [r.asDict() for r in ingest.land_run(spark, sf001, landing).collect()]
    booking = next(m for m in manifest if m["dataset"] == "booking")
    assert booking["byte_size"] > 1000
    landed = spark.read.parquet(posixpath.join(landing, booking["landing_path"]))
    chosen = landed.where("total > 0").first()["id"]
    changed = landed.withColumn("total", F.when(F.col("id").eqNullSafe(chosen), F.col("total") + 0.01).otherwise(F.col("total")))
    changed.write.parquet(posixpath.join(landing, "changed"))
    booking["landing_path"] = "changed"
    with pytest.raises(ingest.LandingError, match="booking$"):
        ingest.load_raw(spark, manifest, landing, store)
    with pytest.raises(ingest.LandingError, match="booking$"):
        pipeline.check_and_load(spark, ingest.scan_sources(spark, sf001), manifest, landing, store, scratch_dir)
    assert not store.exists("raw", "booking") and not store.exists("raw", "provider")
    report = {c["dataset"]: c for c in pipeline.read_report(spark, scratch_dir, "landing_check")["copies"]}
    copies = landed.where(F.col("id") == chosen).count()
    assert (report["booking"]["missing_rows"], report["booking"]["extra_rows"]) == (copies, copies)
    assert report["search"]["status"] == "ok"


def test_rows_differ_by_any_value_and_by_number(spark):
    schema = "a string, b struct<x: double, y: string>"
    rows = [(None, (1.0, None)), ("", (0.0, " ")), (" ", None), (" ", (None, None)), ("n", (float("nan"), "n")), ("r", None), ("r", None)]
    source = spark.createDataFrame(rows, schema)
    assert ingest.row_differences(source, source.repartition(3)) == (0, 0)
    for place, other in [(0, ("", (1.0, None))), (1, ("", (-0.0, " "))), (2, (" ", (None, None))), (0, (None, (None, "1.0"))), (5, ("n", (float("nan"), "n")))]:
        copy = spark.createDataFrame(rows[:place] + [other] + rows[place + 1 :], schema)
        assert ingest.row_differences(source, copy) == (1, 1)
        sums = [ingest.checksum_of(df.agg(F.count(F.lit(1)).alias("rows"), *ingest.checksum_metrics(df)).first()) for df in (source, copy)]
        assert sums[0] != sums[1]
    assert ingest.row_differences(source, source.limit(0)) == (7, 0)
