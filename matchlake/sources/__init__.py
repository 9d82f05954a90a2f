"""Data sources and sinks: response logs, JSON documents, table folders and SQL databases."""
