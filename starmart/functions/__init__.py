"""Column expressions: native Spark SQL building blocks, no Python workers."""
