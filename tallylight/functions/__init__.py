"""Domain-independent column helpers and skew-safe transforms."""
