"""Totals upsert over the stored changelog, and removal of replayed detail batches."""

import pytest

from rsvpflow.operators.detail import detail_replay_dedup
from rsvpflow.plans import batch
from rsvpflow.schemas import DETAIL_COLUMNS


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upserted_totals_equal_current_totals(spark, data_root, which):
    d = f"{data_root}/{which}"
    a = batch.changelog_upsert_current_totals(spark, d)
    b = batch.current_totals_from_changelog(spark, d)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _doc(spark, rows):
    cols = ", ".join(f"{c} string" for c in DETAIL_COLUMNS if c != "group_topics")
    schema = f"{cols}, group_topics array<struct<urlkey:string,topic_name:string>>, batch_id bigint"
    full = []
    for name, resp, b in rows:
        rec = {c: None for c in DETAIL_COLUMNS}
        rec.update(group_name=name, response=resp)
        full.append(tuple(rec[c] for c in DETAIL_COLUMNS if c != "group_topics") + (None, b))
    return spark.createDataFrame(full, schema).select(*DETAIL_COLUMNS, "batch_id")


def test_replayed_batches_are_halved(spark):
    docs = _doc(
        spark,
        [
            # Batch 0 was written twice: every document appears twice.
            ("A", "yes", 0), ("A", "yes", 0), ("B", "no", 0), ("B", "no", 0),
            # Batch 1 was written once and holds a redelivery.
            ("A", "yes", 1), ("A", "yes", 1), ("C", "yes", 1),
            # Batch 2 was written twice and holds a redelivery.
            ("D", "yes", 2), ("D", "yes", 2), ("D", "yes", 2), ("D", "yes", 2), ("E", None, 2), ("E", None, 2),
        ],
    )
    got = sorted((r.group_name, r.batch_id) for r in detail_replay_dedup(docs).collect())
    assert got == [("A", 0), ("A", 1), ("A", 1), ("B", 0), ("C", 1), ("D", 2), ("D", 2), ("E", 2)]
