"""Models for on-time delivery, seller performance and review text."""
