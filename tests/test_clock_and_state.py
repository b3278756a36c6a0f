"""Batches, windows and running state on the timed lines of the fixtures:
origin at the epoch, 3 s batches, 9 s windows sliding 6 s."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidewater.operators import state, windows
from tidewater.operators.aggregate import batch_word_counts
from tidewater.operators.tokens import stamp_batches, tokenize

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
LINES = [(0, 1, "a b a"), (1, 4, "b c"), (2, 7, "a"), (4, 13, "c c")]


def timed(spark):
    rows = [(i, datetime.fromtimestamp(t, timezone.utc), v) for i, t, v in LINES]
    df = spark.createDataFrame(rows, "line_id long, ts timestamp, value string")
    return tokenize(stamp_batches(df, "ts", 3, EPOCH), keep=["line_id", "batch_id"])


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_batch_counts(spark):
    c = batch_word_counts(timed(spark))
    assert as_set(c, ["batch_id", "word", "cnt"]) == {
        (0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1), (4, "c", 2)}


def test_window_plans_agree(spark):
    t = timed(spark)
    counts = batch_word_counts(t)
    plain = windows.window_counts(t, origin=EPOCH)
    fused = windows.fused_window_counts(counts, origin=EPOCH)
    incr = windows.incremental_window_counts(counts, origin=EPOCH)
    end = lambda df: {(int(r.window_end.timestamp()), r.word, r.cnt) for r in df.collect()}
    expected = {(6, "a", 2), (6, "b", 2), (6, "c", 1), (12, "a", 1), (12, "b", 1), (12, "c", 1), (18, "c", 2)}
    assert end(plain) == expected
    assert end(fused) == expected
    assert end(incr) == expected


def test_departed_words_stay_at_zero(spark):
    counts = batch_word_counts(timed(spark))
    d = windows.incremental_window_counts(counts, origin=EPOCH, keep_departed=True)
    got = {(int(r.window_end.timestamp()), r.word, r.cnt) for r in d.collect()}
    assert (18, "a", 0) in got and (18, "b", 0) in got and (18, "c", 2) in got
    assert max(e for e, _, _ in got) == 18


def test_running_snapshot_covers_idle_batches(spark):
    counts = batch_word_counts(timed(spark))
    snap = state.running_totals_snapshot(counts, 4)
    got = as_set(snap, ["batch_id", "word", "total"])
    assert {(3, "a", 3), (3, "b", 2), (3, "c", 1)} <= got
    assert {(4, "a", 3), (4, "b", 2), (4, "c", 3)} <= got
    assert len(got) == 2 + 3 + 3 + 3 + 3


def test_expiry_and_decay(spark):
    rows = [(0, "w", 2), (1, "w", 1), (102, "w", 5), (103, "x", 1)]
    counts = spark.createDataFrame(rows, "batch_id long, word string, cnt long")
    exp = as_set(state.running_totals_with_expiry(counts, 100), ["batch_id", "word", "total", "life_start"])
    assert exp == {(0, "w", 2, 0), (1, "w", 3, 0), (102, "w", 5, 102), (103, "x", 1, 103)}
    dec = {(r.batch_id, r.word): r.score for r in state.decayed_scores(counts).collect()}
    assert dec[(1, "w")] == 2.0
    assert abs(dec[(102, "w")] - (5 + 3 * 0.5 ** 101)) < 1e-12
