"""Column expressions used across the jobs (periods, timestamps, history lines, payloads)."""
