"""Builders for scalar SQL expressions.

Each helper takes and returns SQL expression strings, so they can be nested and passed directly to
``selectExpr``, ``where`` or ``F.expr``. The expressions are independent of the session time zone
and ANSI mode, and return null for invalid values instead of failing.
"""
