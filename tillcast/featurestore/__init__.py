"""Feature view definitions, point-in-time retrieval and latest-value tables."""
