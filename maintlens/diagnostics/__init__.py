"""Health reports, findings and grades computed from runs and updates."""
