"""DataFrame operators: parsing, validation, measures, reports, serving reads,
ordering, lateness, deduplication and metric time series."""
