"""spanaudit: delivery audit records from distributed-tracing spans, on Spark.

Business messages enter through source adapters, fan out to target systems,
and every service reports tracing spans. This package turns the span topic
into one audit record per message (where it came from, which targets it
reached and how each delivery ended), keeps the record current in batch and
in Structured Streaming, maintains a searchable index of current records and
reports on failures, pending deliveries and latency.

Modules:
    functions  -- column expressions (ids, times, flags, JSON encoding)
    sources    -- table readers and writers with declared schemas
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- jobs of (spark, data_dir) that read the tables and run operators
    streaming  -- restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
