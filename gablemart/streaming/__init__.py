"""Incremental jobs that process only the data that has arrived since their last run.

Each job reads its input as a file stream, processes the available data and stops. When rerun with
the same ``out_dir``, it resumes from its checkpoint without losing or duplicating rows. Publishers
restate figures years later, so there are no watermarks: late data is never dropped, and results do
not depend on arrival order or batch boundaries.
"""
