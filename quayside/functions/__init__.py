"""Column expressions and small scalar helpers with no built-in Spark equivalent."""
