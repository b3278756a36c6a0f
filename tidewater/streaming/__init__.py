"""Structured Streaming jobs: replayable sources, exactly-once micro-batch
logs, console previews, key-value delivery, restart and drain-and-stop."""
