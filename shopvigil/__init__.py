"""shopvigil: Spark jobs that monitor an online shop's raw event feeds.

The package turns raw behaviour, web-log, sign-in and order lines into typed
tables, ranks the hottest items, categories, URLs and clients over sliding
event-time windows, detects bursts and pairs of failed sign-ins, and reports
whether each order was paid before its deadline.  Every job is a function from
DataFrame to DataFrame, so the same logic serves stored tables, backfills and
Structured Streaming micro-batches.

Layout:

* ``sources``   -- raw table readers with explicit schemas, Kafka source/sink.
* ``functions`` -- column expressions: strict field parsing, report rendering.
* ``operators`` -- generic operators: sliding-window counts, top-N, event
  sequences (pairs, bursts, followed-by), watermark lateness, sessions.
* ``plans``     -- the monitoring jobs composed from the operators.
* ``streaming`` -- the continuous forms of ingest, ranking and detection.
"""

__version__ = "0.1.0"
