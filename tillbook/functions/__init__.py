"""Column expressions for money, UTC dates and raw input strings. All of them run in the JVM."""
