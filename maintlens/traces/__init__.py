"""Engine event traces: capture rules, ring-buffer polls, statement pairing and spill attribution."""
