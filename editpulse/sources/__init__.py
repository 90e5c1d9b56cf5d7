"""Data sources and sinks: captures, topics, tables and working directories."""
