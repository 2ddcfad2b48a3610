"""Column expressions for JSON, record ids, timestamps and messages. All of them run in the JVM."""
