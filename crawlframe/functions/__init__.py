"""Column expressions for URLs, HTML and time. All of them run inside the JVM."""
