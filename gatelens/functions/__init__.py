"""Spark SQL expression builders. Each takes SQL strings, such as column names, and returns a SQL string.

Strings compose easily, including inside lambdas, and a whole expression is sent to the JVM in one call, whereas each
``Column`` operator requires several.
"""
