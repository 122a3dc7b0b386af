"""Column expressions built from native Spark functions, which run in the JVM."""
