"""Example recipes, each applying a single pipeline step to a table in a data directory.

Use them as starting points for ad-hoc queries or to inspect a step's raw output.
"""
