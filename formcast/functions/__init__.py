"""Column expressions for cleaning numbers, names and dates and for scoring. All run in the JVM."""
