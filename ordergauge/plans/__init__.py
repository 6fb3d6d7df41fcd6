"""Batch jobs that write the star schema and the tables derived from it."""
