"""Column expressions that implement the business rules. All of them run in the JVM."""
