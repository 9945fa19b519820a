"""Spark SQL expression builders. They take and return SQL strings, which Spark parses in one call."""
