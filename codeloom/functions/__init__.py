"""Column expressions for text, paths, identifiers and JSON. All of them run in the JVM."""
