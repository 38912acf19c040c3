"""Column expressions for JSON, counters, names, numbers and time. All of them run in the JVM."""
