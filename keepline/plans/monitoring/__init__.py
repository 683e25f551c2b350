"""Jobs that monitor production models using their logged scores."""
