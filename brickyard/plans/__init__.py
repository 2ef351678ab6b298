"""Jobs and queries composed from the operators: layer builds, loads, checks, analytics, models."""
