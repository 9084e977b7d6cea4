"""Column expressions shared by all operators. Nothing here reads data or starts a job."""
