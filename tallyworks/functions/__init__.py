"""Column expressions built from native Spark functions, plus array helpers for Arrow UDFs."""
