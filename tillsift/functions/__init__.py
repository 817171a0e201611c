"""Column expressions. Each takes column names or SQL snippets and is evaluated inside the JVM."""
