"""Data quality checks to run after a load or a build."""
