"""Predefined queries. Each takes (spark, data_dir) and returns a DataFrame.

The `*_sql` modules provide reference implementations in DuckDB SQL, and the tests compare the two.
"""
