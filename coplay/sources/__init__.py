"""Reading and validating input tables, and writing results idempotently."""
