"""Column expressions. All of them run in the JVM; the library uses no Python UDFs."""
