"""The data products, composed from the operators: one package per subject.

In each package, ``queries`` offers every product as a function of a session and a data folder,
and ``duckdb_sql`` restates results in plain SQL for the tests to compare with. The entry points in
``jobs`` publish to a folder of the caller's choice.
"""
