"""Column expressions for parsing raw cells, headers and file names. All run natively in the JVM."""
