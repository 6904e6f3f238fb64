"""Prepare text corpora for language model training.

Each module provides one DataFrame-to-DataFrame operator, and ``jobs`` applies them to the tables
in a data directory. The rest of the library does not depend on this package.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and
adds its results as new columns. These overwrite input columns of the same name; all other columns
pass through regardless of name. Text offsets are zero-based and measured in code points, and a
span's ``end`` is exclusive.
"""
