"""Report definitions. Each takes a `Clickstream` and returns a DataFrame; `queries` runs them on a data folder."""
