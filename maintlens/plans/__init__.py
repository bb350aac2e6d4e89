"""Dry-run planning: which statistics each job would update, in what order and at what sample rate."""
