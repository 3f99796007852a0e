"""Readers, parsers and writers for log ingestion and table output."""
