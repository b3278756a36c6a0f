"""tidewater: word counts, windows, running state and delivery for text and event
streams, written as plain Spark DataFrame functions.

Every operator takes and returns a DataFrame, so the same code runs over a stored
table (with time as a column) and inside a Structured Streaming query.
"""

__version__ = "0.1.0"
