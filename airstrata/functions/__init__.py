"""Scalar expression builders that take and return Spark SQL strings, for use in ``selectExpr`` and ``where``.

A SQL string is parsed in one JVM call, whereas a ``Column`` costs several calls per operator, and a
nearest-centre expression has hundreds of operators.
"""
