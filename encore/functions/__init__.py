"""Column expressions: calendar fields, number conversions and text helpers.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it runs inside whole-stage code generation.
"""
