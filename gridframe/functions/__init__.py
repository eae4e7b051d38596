"""Scalar expression helpers used by the operators.

They take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``. An entire
expression then takes a single JVM call, whereas building it from ``Column`` objects can take hundreds.
"""
