"""Column expressions. Nothing here reads data or depends on the session time zone."""
