"""Multi-step jobs composed from the operators: ingestion, layer builds, refreshes,
and the report jobs that read a folder of landed tables."""
