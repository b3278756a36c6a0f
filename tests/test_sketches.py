"""Approximate jobs stay within their error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from tidewater.operators import sketches, windows
from tidewater.plans import common, log_tables, socket_tables


def test_distinct_words_per_window(spark, sf001):
    est = socket_tables.approx_distinct_words_per_window(spark, sf001)
    t = common.socket_tokens(common.load(spark, sf001, "socket_lines"), ["batch_id"])
    exact = windows.explode_windows(t).groupBy("window_idx").agg(F.count_distinct("word").alias("exact"))
    exact = windows.add_window_bounds(exact).select("window_end", "exact")
    j = est.join(exact, "window_end").collect()
    assert len(j) == exact.count()
    for r in j:
        if r.exact <= 100:
            assert r.est_distinct == r.exact
        else:
            assert abs(r.est_distinct - r.exact) <= 0.05 * r.exact


def test_count_min_never_undercounts(spark, sf001):
    est = socket_tables.approx_word_counts_per_batch(spark, sf001)
    exact = common.socket_batch_counts(common.load(spark, sf001, "socket_lines"))
    n = exact.groupBy("batch_id").agg(F.sum("cnt").alias("n"))
    j = est.join(exact, ["batch_id", "word"], "full").join(n, "batch_id")
    assert j.where(F.col("est_cnt").isNull() | F.col("cnt").isNull()).count() == 0
    assert j.where(F.col("est_cnt") < F.col("cnt")).count() == 0
    over = j.groupBy("batch_id").agg(
        F.avg(F.when(F.col("est_cnt") <= F.col("cnt") + 0.001 * F.col("n"), 1).otherwise(0)).alias("ok")
    )
    assert over.agg(F.min("ok")).first()[0] >= 0.99


def test_count_min_sketches_are_not_broadcast(spark, capsys):
    tokens = spark.createDataFrame([(0, "a"), (0, "a"), (1, "b"), (1, None)], "batch_id long, word string")
    est = sketches.count_min_estimates(tokens)
    est.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(0, "a", 2), (1, "b", 1)} <= set(map(tuple, est.collect()))


def test_heavy_hitters(spark, sf001):
    est = socket_tables.approx_heavy_hitters_per_window(spark, sf001)
    t = common.socket_tokens(common.load(spark, sf001, "socket_lines"), ["batch_id"])
    wc = windows.window_counts(t).select("window_end", "word", "cnt")
    n = wc.groupBy("window_end").agg(F.sum("cnt").alias("n"))
    j = wc.join(n, "window_end").join(est, ["window_end", "word"], "left")
    assert j.where((F.col("cnt") >= 0.01 * F.col("n")) & F.col("est_cnt").isNull()).count() == 0
    rep = j.where(F.col("est_cnt").isNotNull())
    assert rep.where(F.col("cnt") < 0.009 * F.col("n")).count() == 0
    assert rep.where(F.abs(F.col("est_cnt") - F.col("cnt")) > 0.001 * F.col("n")).count() == 0


def test_quantiles(spark, sf001):
    q = socket_tables.approx_line_length_quantiles(spark, sf001).collect()
    lines = common.with_batch(common.load(spark, sf001, "socket_lines")).select(
        "batch_id", F.char_length("value").alias("len")
    )
    lens = {}
    for r in lines.collect():
        lens.setdefault(r.batch_id, []).append(r.len)
    for r in q:
        xs = sorted(lens[r.batch_id])
        n = len(xs)
        assert r.lines == n
        for qq, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_keys(spark, sf001):
    est = log_tables.approx_distinct_keys_per_batch(spark, sf001)
    exact = log_tables.kafka_partition_batch_counts(spark, sf001)
    del exact
    from tidewater.plans.common import log_texts

    r = log_texts(common.load(spark, sf001, "topic_records"))
    ex = r.groupBy("topic", "batch_id").agg(F.count_distinct("key").alias("exact"))
    for row in est.join(ex, ["topic", "batch_id"]).collect():
        if row.exact <= 100:
            assert row.est_keys == row.exact
        else:
            assert abs(row.est_keys - row.exact) <= 0.05 * row.exact
