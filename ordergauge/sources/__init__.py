"""Readers and writers for landing files, feeds and stored tables."""
