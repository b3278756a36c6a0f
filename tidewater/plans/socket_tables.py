"""Socket-line jobs in table form: tokens, batches, windows, state, top words,
bigrams, normalization, monitoring and sketches.

Each job reads ``socket_lines`` and derives the 3 s batch of a line from its
own ``recv_ts``, so a late-stamped line counts in the batch of its stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS, ORIGIN_US, SLIDE_SECONDS
from tidewater.functions.text import java_split_tokens, normalized_tokens
from tidewater.operators import sketches, state, topk, windows
from tidewater.operators.aggregate import batch_word_counts
from tidewater.operators.tokens import batch_bounds, pair_with_one, tokenize
from tidewater.plans.common import load, socket_batch_counts, socket_tokens, with_batch


def _lines(spark, data_dir):
    return load(spark, data_dir, "socket_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line, split on single spaces."""
    return tokenize(_lines(spark, data_dir), keep=["line_id"])


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, 1) per token, duplicates kept."""
    return pair_with_one(tokenize(_lines(spark, data_dir), keep=["line_id"])).withColumn(
        "cnt", F.col("cnt").cast("int")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's 3 s batch and the batch bounds."""
    b = with_batch(_lines(spark, data_dir)).select("line_id", "batch_id")
    return batch_bounds(b, BATCH_SECONDS)


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten per-batch word counts of every batch by count, then word."""
    from tidewater.streaming.runner import preview_rows

    counts = socket_batch_counts(_lines(spark, data_dir))
    p = preview_rows(counts, "batch_id", [F.col("cnt").desc(), F.col("word").asc()])
    return p.select("batch_id", F.col("rn").cast("int"), "word", "cnt", "more")


def window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token in each 9 s window sliding 6 s, unaggregated."""
    t = socket_tokens(_lines(spark, data_dir), ["line_id", "batch_id"])
    return windows.window_rows(t).select("window_start", "window_end", "line_id", "pos", "word")


def window_departed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental window counts without the zero filter."""
    counts = socket_batch_counts(_lines(spark, data_dir))
    out = windows.incremental_window_counts(counts, keep_departed=True)
    return out.select("window_end", "word", "cnt")


def decayed_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """score(b) = 0.5 * score(b - 1) + cnt(b), per word."""
    counts = socket_batch_counts(_lines(spark, data_dir))
    return state.decayed_scores(counts, decay=0.5)


def batch_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens, empty tokens and exact distinct words per batch."""
    lines = with_batch(_lines(spark, data_dir))
    per_line = lines.select("batch_id", java_split_tokens("value").alias("t"))
    line_stats = per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("t")).cast("bigint").alias("tokens"),
        F.sum(F.size(F.filter("t", lambda x: x == F.lit("")))).cast("bigint").alias("empty_tokens"),
    )
    distinct = (
        per_line.select("batch_id", F.explode("t").alias("word"))
        .distinct()
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return line_stats.join(distinct, "batch_id", "left").select(
        "batch_id", "lines", "tokens", "empty_tokens",
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def socket_host_batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens, empty tokens and UTF-8 bytes per host and batch."""
    lines = with_batch(_lines(spark, data_dir))
    t = java_split_tokens("value")
    return lines.select(
        "host", "batch_id", t.alias("t"), F.octet_length("value").alias("b")
    ).groupBy("host", "batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("t")).cast("bigint").alias("tokens"),
        F.sum(F.size(F.filter("t", lambda x: x == F.lit("")))).cast("bigint").alias("empty_tokens"),
        F.sum("b").cast("bigint").alias("value_bytes"),
    )


def _window_counts(spark, data_dir):
    return windows.fused_window_counts(socket_batch_counts(_lines(spark, data_dir)))


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten words of each window, ties kept."""
    c = _window_counts(spark, data_dir)
    return topk.top_k_per_group(c, "window_end", "cnt", 10).select("window_end", "word", "cnt", "rank")


def top_words_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words, ties at the cutoff kept."""
    t = tokenize(_lines(spark, data_dir))
    counts = t.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return topk.top_k_overall(counts, "cnt", 100).select("word", "cnt", "rank")


def new_words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First batch of every word and its count there."""
    counts = socket_batch_counts(_lines(spark, data_dir))
    first = counts.groupBy("word").agg(F.min_by(F.struct("batch_id", "cnt"), "batch_id").alias("f"))
    return first.select("word", F.col("f.batch_id").alias("first_batch"), F.col("f.cnt").alias("cnt"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's count against the previous window's."""
    counts = socket_batch_counts(_lines(spark, data_dir))
    cur = windows.fused_window_counts(counts)
    prev = cur.select(
        (F.col("window_end") + F.expr(f"INTERVAL {SLIDE_SECONDS} SECONDS")).alias("window_end"),
        "word",
        F.col("cnt").alias("prev_cnt"),
    )
    j = cur.join(prev, ["window_end", "word"], "left").withColumn(
        "prev_cnt", F.coalesce("prev_cnt", F.lit(0)).cast("bigint")
    )
    return j.select(
        "window_end", "word", "cnt", "prev_cnt",
        ((F.col("cnt") - F.col("prev_cnt")) / F.greatest(F.col("prev_cnt"), F.lit(1))).cast("double").alias("growth"),
    )


def word_bigram_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent token pairs within lines, counted per batch."""
    lines = with_batch(_lines(spark, data_dir))
    t = lines.select("batch_id", java_split_tokens("value").alias("t"))
    pairs = t.select(
        "batch_id",
        F.explode(
            F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))), F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))))
        ).alias("p"),
    )
    return pairs.groupBy("batch_id", F.col("p.0").alias("first_word"), F.col("p.1").alias("second_word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts of normalized words."""
    lines = with_batch(_lines(spark, data_dir))
    words = lines.select("batch_id", F.explode(normalized_tokens("value")).alias("word"))
    return batch_word_counts(words)


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of line length (code points) per batch."""
    lines = with_batch(_lines(spark, data_dir)).select("batch_id", F.char_length("value").alias("len"))
    return sketches.approx_quantiles(lines, "batch_id", "len")


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per window from per-batch HLL sketches."""
    t = socket_tokens(_lines(spark, data_dir), ["batch_id"])
    per_batch = sketches.batch_hll(t, ["batch_id"], "word")
    return sketches.distinct_per_window(per_batch)


def approx_heavy_hitters_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with at least 1 % of a window's tokens (Misra-Gries summaries)."""
    t = socket_tokens(_lines(spark, data_dir), ["batch_id"])
    return sketches.heavy_hitters_per_window(t, share=0.01, k=4000)


def approx_word_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch word counts from a count-min sketch (never undercounting)."""
    t = socket_tokens(_lines(spark, data_dir), ["batch_id"])
    return sketches.count_min_estimates(t, epsilon=0.001, delta=0.01)


def word_count_forecast(spark: SparkSession, data_dir: str, top: int = 100, history: int = 4) -> DataFrame:
    """Forecast of each frequent word's count in the next window.

    Frequent words are the ``top`` words over the whole stream (ties kept).
    For every window from a word's first appearance to the last window, the
    forecast for the following window is a least-squares linear trend over the
    last ``history`` window counts (zeros for windows without the word),
    clipped at zero; ``actual_next`` holds the next window's count for scoring.
    """
    counts = socket_batch_counts(_lines(spark, data_dir))
    wc = windows.fused_window_counts(counts)
    totals = wc.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    frequent = topk.top_k_overall(totals, "cnt", top).select("word")
    slide_us = SLIDE_SECONDS * 1_000_000
    wc = wc.join(frequent, "word").withColumn("_k", (F.unix_micros("window_end") / slide_us).cast("bigint"))
    last_k = wc.agg(F.max("_k")).scalar()
    spans = wc.groupBy("word").agg(F.min("_k").alias("_first"))
    grid = spans.select("word", F.explode(F.sequence("_first", last_k)).alias("_k"))
    filled = grid.join(wc.select("word", "_k", "cnt"), ["word", "_k"], "left").withColumn(
        "cnt", F.coalesce("cnt", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("word").orderBy("_k")
    hist = w.rowsBetween(-(history - 1), 0)
    # Least-squares slope over the last points, x = window index.
    n = F.count(F.lit(1)).over(hist)
    sx, sy = F.sum("_k").over(hist), F.sum("cnt").over(hist)
    sxx, sxy = F.sum(F.col("_k") * F.col("_k")).over(hist), F.sum(F.col("_k") * F.col("cnt")).over(hist)
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    forecast = F.greatest(intercept + slope * (F.col("_k") + 1), F.lit(0.0))
    out = filled.select(
        "word",
        F.timestamp_micros(F.col("_k") * slide_us).alias("window_end"),
        "cnt",
        F.timestamp_micros((F.col("_k") + 1) * slide_us).alias("next_window_end"),
        forecast.cast("double").alias("forecast"),
        F.lead("cnt").over(w).alias("actual_next"),
    )
    return out


def late_line_drop_windows(spark: SparkSession, data_dir: str, delay_seconds: int = 0) -> DataFrame:
    """Window counts where lines arriving behind the watermark are dropped.

    Lines arrive in ``line_id`` order. When a line arrives, the watermark is
    the largest ``recv_ts`` among earlier arrivals minus ``delay_seconds``; the
    line is dropped from every window that ended at or before the watermark,
    as an append-mode streaming aggregation drops rows of closed windows.
    Output: window_start, window_end, word, cnt (kept tokens) and dropped
    (tokens dropped from that window as late).
    """
    from tidewater.operators.ordered import prior_max

    lines = with_batch(_lines(spark, data_dir)).withColumn("_t", F.unix_micros("recv_ts")).withColumn("_one", F.lit(1))
    lines = prior_max(lines, ["_one"], "line_id", "_t", "_wm_src", bucket_size=100_000)
    wm = F.col("_wm_src") - F.lit(delay_seconds * 1_000_000)
    t = tokenize(lines, keep=["batch_id", "_wm_src", "line_id"])
    rows = windows.explode_windows(t)
    rows = rows.withColumn("_end", F.lit(ORIGIN_US) + F.col("window_idx") * F.lit(SLIDE_SECONDS * 1_000_000))
    rows = rows.withColumn("_late", F.coalesce(F.col("_end") <= wm, F.lit(False)))
    agg = rows.groupBy("window_idx", "word").agg(
        F.sum(F.when(~F.col("_late"), 1).otherwise(0)).cast("bigint").alias("cnt"),
        F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("bigint").alias("dropped"),
    )
    out = windows.add_window_bounds(agg)
    return out.select("window_start", "window_end", "word", "cnt", "dropped")
