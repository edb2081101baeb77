"""Read-only health and data quality reports for the fetch process, payloads and stored tables."""
