"""Jobs that write to a warehouse. Each is idempotent and commits its tables atomically."""
