"""Column expressions shared by the queries (all JVM built-ins)."""
