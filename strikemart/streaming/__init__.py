"""Structured Streaming ingestion of landed CSV files."""
