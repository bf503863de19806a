"""Plain Python reference implementations that compute each query's expected result row by row.

This package does not import the library under test. Each function named after a query takes an
``InputFolder`` and returns dicts containing at least that query's output columns.
"""
