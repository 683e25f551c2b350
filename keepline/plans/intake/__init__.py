"""Jobs that load, validate and maintain the input tables."""
