"""isobar: weather telemetry on Spark.

The package turns a topic of raw weather API documents into typed observations,
archives them, computes watermarked tumbling-window aggregates and answers the
dashboard's serving queries. Every operator is a ``DataFrame -> DataFrame``
function, so the same code runs in batch and, where Spark allows it, in
Structured Streaming.

Layout:

- ``isobar.schemas``: the fixed payload schema and the column sets of each table.
- ``isobar.functions``: column expressions (JSON decoding, UTC text stamps).
- ``isobar.operators``: decoding, windows, serving queries, gap filling,
  API responses and archive validation.
- ``isobar.sources``: tables, the topic (Kafka or a folder of envelope files),
  the serving store and the file archives.
- ``isobar.streaming``: the lake, archive and live window jobs.
- ``isobar.plans``: the named jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
