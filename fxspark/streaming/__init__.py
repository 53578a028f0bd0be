"""Structured Streaming jobs: continuous feed loads and incremental metrics."""
