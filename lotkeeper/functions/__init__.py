"""Column expressions for the shop's rules; all of them run inside the JVM."""
