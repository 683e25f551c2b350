"""Storage layer: input tables, CSV I/O, scratch space and persisted state."""
