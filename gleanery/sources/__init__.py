"""Data sources and sinks: tables, the harvest store, standalone files and the web."""
