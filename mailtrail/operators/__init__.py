"""DataFrame operators: parsing, conforming, per-message aggregation and skew-safe transforms."""
