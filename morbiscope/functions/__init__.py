"""Column expressions for codes, dates and scores. All of them run inside the JVM."""
