"""Structured Streaming jobs: CSV delivery ingest, the hourly fraud KPI, de-duplication,
watermarked hour windows and scoring. Every job keeps its progress and state in a
checkpoint folder, so a stopped job restarts where it left off."""
