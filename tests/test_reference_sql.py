"""Spark jobs against reference SQL run in DuckDB over the same tables."""

import pytest

from rsvpflow.operators import changelog, detail, topic_reports
from rsvpflow.plans import batch
from tests.helpers import duckdb_rows, rows

CASES = [
    ("current_totals_from_changelog", changelog.CURRENT_TOTALS_SQL, ["count_changelog"]),
    ("changelog_replay_dedup", changelog.REPLAY_DEDUP_SQL, ["count_changelog"]),
    ("changelog_batch_deltas", changelog.BATCH_DELTAS_SQL, ["count_changelog"]),
    ("changelog_from_detail_batches", changelog.CHANGELOG_FROM_DETAIL_SQL, ["detail_documents"]),
    ("detail_rows_per_batch", detail.DETAIL_ROWS_PER_BATCH_SQL, ["detail_documents"]),
    ("detail_documents_to_counts", detail.DETAIL_TO_COUNTS_SQL, ["detail_documents"]),
    ("reconcile_detail_with_changelog", detail.RECONCILE_SQL, ["detail_documents", "count_changelog"]),
    ("offset_gaps_per_partition", topic_reports.OFFSET_GAPS_SQL, ["rsvp_records"]),
    ("late_record_report", topic_reports.LATE_RECORDS_SQL, ["rsvp_records"]),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql, tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, which, name, sql, tables):
    d = f"{data_root}/{which}"
    got = getattr(batch, name)(spark, d)
    cols = got.columns
    assert rows(got) == duckdb_rows(sql, tables, d, cols)
