"""Column expressions used by the pipelines; all are JVM-side Spark functions."""
