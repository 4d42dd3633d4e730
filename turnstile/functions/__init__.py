"""Column expressions shared by the jobs: time, text and order-preserving ranks."""
