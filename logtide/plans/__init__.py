"""Multi-step jobs: ingest state, the incremental ingest and the request answering plan."""
