"""DataFrame transformations, parameterized by column names and independent of storage paths."""
