"""Storage for intermediate and published tables."""
