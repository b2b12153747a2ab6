"""Column-expression helpers shared by the table jobs (all JVM-side)."""
