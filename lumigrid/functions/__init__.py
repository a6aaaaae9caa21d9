"""Column expressions: binning, arithmetic, weighted aggregates, text and dates."""
