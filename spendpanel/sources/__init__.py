"""Read input tables and files, and store result tables."""
