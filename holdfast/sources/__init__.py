"""Read source tables and store results."""
