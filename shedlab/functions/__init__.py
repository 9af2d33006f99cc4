"""Column expressions and the two small per-value decoders (PHP payloads, SQL dump tuples)."""
