"""Change data capture (CDC) and batch jobs that apply changes to stored tables."""
