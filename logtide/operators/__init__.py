"""DataFrame-to-DataFrame operators: validation, enrichment, metrics and file bookkeeping."""
