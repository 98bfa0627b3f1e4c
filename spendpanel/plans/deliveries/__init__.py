"""Load delivered CSV files and merge their corrections into stored tables."""
