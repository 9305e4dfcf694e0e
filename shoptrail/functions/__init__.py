"""Column expressions shared by all jobs: validation rules and time arithmetic."""
