"""logtide: web access-log ingest and analytics on Apache Spark.

Raw gzip access logs are validated, enriched with an IP-range location and
user-agent details, and published as gzipped JSON lines with a per-file
ledger; seven time-range metrics (distinct and seen-once users and domains,
browser, OS and device shares) run over the published events.  Everything
is DataFrame and Structured Streaming code; see ``logtide.jobs`` for the
ready-to-run jobs.
"""
