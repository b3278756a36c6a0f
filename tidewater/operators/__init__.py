"""DataFrame operators: tokens, per-batch aggregates, windows, keyed state,
top-k, sketches and the log, collector and key-value store operators."""
