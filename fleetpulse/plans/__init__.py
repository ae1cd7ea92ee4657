"""Batch jobs and reports, with one package per subject area.

In each package, ``queries`` runs the jobs on the tables in a data directory, and the ``.sql`` files
define the expected results of those queries in plain DuckDB SQL.
"""
