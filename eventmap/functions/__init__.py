"""Column expressions: every function here builds built-in Spark expressions,
so it runs inside the JVM (whole-stage code generation where Spark allows)
with no per-row Python."""
