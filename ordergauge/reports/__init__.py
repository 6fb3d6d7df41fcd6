"""Read-only reports on service quality."""
