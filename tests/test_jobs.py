"""Jobs over the smallest line tables: oracle SQL, laws between reports, brute force."""
import os
from collections import Counter

import duckdb
import pytest

from tessera import jobs
from tessera.plans.warehouse import Load
from tessera.sources.lines import FEEDS, LINE_TABLES, SCAN_LINES_SQL


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_lines_matches_sql(spark, folder):
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(con.execute(SCAN_LINES_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.scan_lines(spark, folder).collect())
    assert got == expected


def test_feed_summary_laws(spark, folder):
    summary = {r.feed: r for r in jobs.feed_summary(spark, folder).collect()}
    assert set(summary) == {f.name for f in FEEDS}
    for r in summary.values():
        assert r.records_read == r.records_inserted + r.skipped_records
    rejects = Counter(r.feed for r in jobs.reject_report(spark, folder).collect())
    assert {f: summary[f].skipped_records for f in summary if summary[f].skipped_records} == dict(rejects)
    counts = {r.table_name: r.rows for r in jobs.table_row_counts(spark, folder).collect()}
    for f in FEEDS:
        assert counts[f.table] == summary[f.name].records_inserted


def test_repair_keeps_rows_and_only_nulls_orphans(spark, folder):
    load = Load.from_folder(spark, folder)
    staged = load.staged("condition").collect()
    repaired = load.table("condition").collect()
    assert len(staged) == len(repaired)
    patients = {r.id for r in load.table("patient").collect()}
    assert all(r.patient_id is None or r.patient_id in patients for r in repaired)
    orphans = {(r.column_name, r.missing_id): r.rows for r in jobs.orphan_report(spark, folder).collect()
               if r.table_name == "condition"}
    lost = Counter(s.patient_id for s in staged if s.patient_id is not None and s.patient_id not in patients)
    assert {k[1]: v for k, v in orphans.items() if k[0] == "patient_id"} == dict(lost)


def test_encounters_by_class_gender_brute_force(spark, folder):
    load = Load.from_folder(spark, folder)
    gender = {}
    for p in load.table("patient").collect():
        gender.setdefault(p.id, []).append(p.gender)
    groups: dict = {}
    for e in load.table("encounter").collect():
        for g in gender.get(e.patient_id, []):
            n, pats = groups.get((e.class_code, g), (0, set()))
            groups[(e.class_code, g)] = (n + 1, pats | {e.patient_id})
    expected = sorted((k[0] or "", k[1] or "", v[0], len(v[1])) for k, v in groups.items())
    got = sorted((r.class_code or "", r.gender or "", r.encounters, r.patients)
                 for r in jobs.encounters_by_class_gender(spark, folder).collect())
    assert got == expected


def test_first_invalid_line_is_minimum(spark, folder):
    rejects = jobs.reject_report(spark, folder).collect()
    firsts = {r.feed: (r.source_file, r.line_number, r.error) for r in jobs.first_invalid_line(spark, folder).collect()}
    expected = {}
    for r in rejects:
        key = (r.source_file, r.line_number, r.error)
        if r.feed not in expected or key[:2] < expected[r.feed][:2]:
            expected[r.feed] = key
    assert firsts == expected


def test_reject_reasons_sum_to_skipped(spark, folder):
    skipped = {r.feed: r.skipped_records for r in jobs.feed_summary(spark, folder).collect() if r.skipped_records}
    reasons = Counter()
    for r in jobs.reject_reasons(spark, folder).collect():
        reasons[r.feed] += r.lines
    assert dict(reasons) == skipped
