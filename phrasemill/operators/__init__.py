"""DataFrame transformations for collocation extraction, including skew-safe joins and rankings."""
