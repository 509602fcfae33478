"""Column expressions used inside the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation, except the
fixed-width seconds formatter, which needs Python's exact float rounding."""
