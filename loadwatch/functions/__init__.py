"""Column expressions for timestamps, batch keys, JSON payloads and statistics."""
