"""Column expressions for data cleaning and text processing. All of them run inside the JVM."""
