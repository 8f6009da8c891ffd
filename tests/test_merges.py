"""Incremental merges give the batch result for any split and order, and ignore replays."""

from pyspark.sql import functions as F

from rsvpflow.operators import state
from rsvpflow.plans import batch
from rsvpflow.schemas import RSVP_KEYS
from rsvpflow.streaming.current import CurrentCounts, answer_messages
from rsvpflow.streaming.merged import MergedTable


def _halves(spark, d):
    recs = batch.topic_records(spark, d)
    return recs.where(F.col("offset") % 2 == 0), recs.where(F.col("offset") % 2 == 1), recs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rsvp_state_merge(spark, odd):
    even, odd_half, recs = _halves(spark, odd)
    m = state.rsvp_messages
    forward = state.merge_rsvp_state(state.merge_rsvp_state(None, m(even)), m(odd_half))
    backward = state.merge_rsvp_state(state.merge_rsvp_state(None, m(odd_half)), m(even))
    want = state.rsvp_state(m(recs))
    for t in (forward, backward):
        assert _same(state.rsvp_state_view(t), want)


def test_event_state_merge(spark, odd):
    even, odd_half, recs = _halves(spark, odd)
    forward = state.merge_event_state(state.event_state(even), state.event_state(odd_half))
    backward = state.merge_event_state(state.event_state(odd_half), state.event_state(even))
    want = state.event_dimension(recs)
    assert _same(state.event_dimension_view(forward), want)
    assert _same(state.event_dimension_view(backward), want)


def test_group_history_merge_in_time_order(spark, odd):
    recs = batch.topic_records(spark, odd)
    cut = "2026-03-15 00:00:00"
    early = recs.where(F.col("timestamp") < F.lit(cut).cast("timestamp"))
    late = recs.where(F.col("timestamp") >= F.lit(cut).cast("timestamp"))
    merged = state.merge_group_history(state.group_history_state(early), late)
    assert _same(state.group_history_view(merged), state.group_history(recs))


def test_merged_table_takes_each_batch_once(spark, odd, scratch):
    """Replays, late batches and folding leave the table as one batch with all messages does."""
    messages = state.rsvp_messages(batch.topic_records(spark, odd)).cache()
    parts = [state.rsvp_state_partial(messages.where(F.col("offset") % 5 == i)) for i in range(5)]
    table = MergedTable(spark, f"{scratch}/t", state.combine_rsvp_state, fold_after=3)
    for i in (0, 3, 2, 2, 0, 4, 1, 3, 1):
        table.merge(parts[i], i)
    assert _same(state.rsvp_state_view(table.read()), state.rsvp_state(messages))
    table.fold()
    table.merge(parts[4], 4)
    # Another session of the same job finds what was merged.
    later = MergedTable(spark, f"{scratch}/t", state.combine_rsvp_state)
    assert _same(state.rsvp_state_view(later.read()), state.rsvp_state(messages))


def test_changed_answers_move_to_their_new_key(spark, odd, scratch):
    """Current counts equal those of all messages at once, for any batches, also when one is written again."""
    messages = answer_messages(batch.topic_records(spark, odd)).cache()
    table = CurrentCounts(spark, scratch)
    table.answers.fold_after = table.counts.fold_after = 2
    for i in (0, 1, 1, 2, 3, 3, 4, 2):
        table.writer()(messages.where(F.pmod(F.xxhash64("offset"), F.lit(5)) == i), i)
    winners = messages.groupBy("rsvp_id").agg(F.max_by(F.struct(*RSVP_KEYS), state.change_order()).alias("w"))
    want = winners.groupBy("w").agg(F.count("w.response").alias("response_count")).select("w.*", "response_count")
    assert _same(table.read(), want)
