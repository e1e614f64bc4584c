"""kestrel: event-stream and commerce analytics as composable Spark DataFrame jobs.

Modules:
    session     -- session defaults (UTC, adaptive execution) and shared folders.
    sources     -- table, file, JDBC and message-queue readers.
    sinks       -- file, JDBC, message-queue, search-index, key-value and wide-column writers.
    operators   -- reusable DataFrame operators (streaks, top-k, windows, keyed running state,
                   sequence patterns, interval joins, change-log merges).
    functions   -- column-level helpers (text splitting, number formatting, user functions).
    plans       -- the named analytics jobs, each a function of (spark, data_dir).
    streaming   -- Structured Streaming forms and the runner that drives them.
"""

__all__ = ["session"]
