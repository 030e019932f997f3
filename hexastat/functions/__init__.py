"""Scalar functions. Each takes column names or SQL expressions and uses only Spark built-in functions."""
