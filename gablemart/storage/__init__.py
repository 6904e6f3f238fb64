"""Storage layer: Parquet tables with crash-safe commits, and shared scratch space."""
