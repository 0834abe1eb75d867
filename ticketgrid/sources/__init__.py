"""Data sources and sinks: files, tables, topics and weather services."""
