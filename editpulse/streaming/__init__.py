"""Structured Streaming jobs. Each takes a streaming DataFrame, a sink and a `StreamRun`."""
