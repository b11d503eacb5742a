"""Column expressions for text, numbers and JSON. All of them run inside the JVM."""
