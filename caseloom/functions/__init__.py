"""Scalar expression builders.

Each takes and returns Spark SQL expression strings, so one definition is shared by ``selectExpr``, the rules and
the registered SQL functions. All of them compile to built-in expressions.
"""
