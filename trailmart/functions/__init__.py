"""Column expressions for key-value arrays, keys, titles, URLs and times. All run in the JVM."""
