"""DataFrame operators for entity-by-period (panel) data, parameterized by column names and thresholds."""
