"""Column expressions. All built-in expressions run in the JVM."""
