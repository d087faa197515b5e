"""Column expressions. All run in the JVM, except for the JSON helpers that use Python UDFs."""
