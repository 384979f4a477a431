"""Column expressions built from Spark's own functions (they stay inside
whole-stage code generation; no Python runs per row)."""
