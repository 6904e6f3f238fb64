"""Time series analysis of the home value index.

Each ZIP has at most one value per month column, so per-ZIP window partitions are always small.
"""
