"""Stream clock constants shared by the jobs.

All jobs measure time from one origin (the moment batch 0 starts) and share
one set of batch, window and queue intervals.
"""

from datetime import datetime, timezone

# Start of batch 0 for every job over the log, socket, collector and queue tables.
ORIGIN = datetime(2026, 3, 2, 8, 0, 0, tzinfo=timezone.utc)
ORIGIN_US = int(ORIGIN.timestamp()) * 1_000_000

# Micro-batch interval of the text jobs and of the queue job, in seconds.
BATCH_SECONDS = 3
QUEUE_BATCH_SECONDS = 6

# Sliding window: 9 s long, emitted every 6 s (both multiples of the batch interval).
WINDOW_SECONDS = 9
SLIDE_SECONDS = 6

# Partition count of the incremental window state.
WINDOW_STATE_PARTITIONS = 2

# Consumer group whose committed offsets the log word count starts from.
WORDCOUNT_GROUP = "wordcount-main"
LOG_TOPICS = ("feed-text", "chat-text", "log-text")

# Marker paths that stop the word-pair and word-count jobs.
WORDPAIRS_STOP_MARKER = "hdfs://nn.cluster.invalid/ctl/stop-wordpairs"
WORDCOUNT_STOP_MARKER = "hdfs://nn.cluster.invalid/ctl/stop-wordcount"
MARKER_POLL_SECONDS = 5

# End of the span the marker report looks at (exclusive).
MARKER_HORIZON = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)
