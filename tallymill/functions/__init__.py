"""Spark SQL expression builders. Each takes and returns SQL strings, so all evaluation stays in the JVM."""
