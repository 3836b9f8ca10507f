"""Spark SQL expression builders. Each takes and returns SQL expression strings.

Most expressions are generated from a table's schema. A SQL string reaches the JVM in one Py4J call,
whereas the equivalent ``Column`` tree takes thousands of calls in every micro-batch. Pass the
results to ``selectExpr``, ``where`` or ``expr``. None depends on the session time zone or ANSI mode.
"""
