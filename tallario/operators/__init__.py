"""DataFrame operators parameterized by keys, columns and thresholds."""
