"""Structured Streaming versions of ingestion and ledger monitoring."""
