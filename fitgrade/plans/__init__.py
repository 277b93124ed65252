"""End-to-end batch jobs over a store. Each is safe to rerun after an interruption and returns a run report."""
