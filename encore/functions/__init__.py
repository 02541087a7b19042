"""Column expressions: calendar arithmetic, ages, rounding and text filling.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""
