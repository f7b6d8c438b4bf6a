"""DataFrame transformations that define each data layer: cleaning, amendments, marts and reports."""
