"""Individual steps of the warehouse build, exposed as standalone jobs.

Use these to inspect a step's output when debugging an unexpected value in the warehouse.
"""
