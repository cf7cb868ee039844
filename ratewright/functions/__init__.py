"""Column expressions for text, dates, money and JSON. All of them run inside the JVM."""
