"""Column expressions shared by the jobs: dates, money, hashing and JSON."""
