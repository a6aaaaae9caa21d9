"""DataFrame-to-DataFrame transformations that do not read source tables or publish output."""
