"""Column expressions shared by the parsers and text jobs (all JVM-side)."""
