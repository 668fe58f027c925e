"""Column expressions shared by the jobs (local clock to UTC conversion)."""
