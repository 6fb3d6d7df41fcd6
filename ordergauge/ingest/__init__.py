"""Ingest delimited files from the landing zone into typed raw tables."""
