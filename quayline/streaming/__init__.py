"""Continuous queries: topic ingest into bronze, and delay-risk scoring."""
