"""DataFrame operators: dedup, Silver, star, measures, reports, maintenance, quality,
audit, security and synthetic data."""
