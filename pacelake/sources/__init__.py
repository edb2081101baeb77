"""Data sources and sinks: the service API, catalog tables, databases and files."""
