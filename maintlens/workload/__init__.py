"""Stored query plan analysis: table references, workload scores and forced-plan failures."""
