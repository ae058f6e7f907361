"""Batch reports and jobs.

Each ``*_sql`` module states the results of the module beside it in plain DuckDB SQL, with none of
the rewrites made for scale. The tests compare the two.
"""
