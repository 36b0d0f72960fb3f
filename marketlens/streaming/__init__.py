"""Structured Streaming jobs over folders that receive appended batches, with idempotent,
resumable commits."""
