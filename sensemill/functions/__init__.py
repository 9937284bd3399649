"""Scalar Spark SQL expressions composed of built-in functions. None of the expressions raises on invalid input.

The functions take and return SQL strings, e.g. ``local_day("ts", zone)``; pass the result to ``F.expr``, ``where``
or :func:`sensemill.functions.expressions.to_named_columns`. A SQL string needs one JVM call, whereas building the
decoders from ``Column`` objects needs about 30,000, which takes longer than running a small batch.
"""
