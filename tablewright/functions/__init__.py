"""Column helpers (JVM-side) and the per-page HTML helper."""
