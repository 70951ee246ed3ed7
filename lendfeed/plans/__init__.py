"""Jobs that orchestrate the operators. This is the only layer that modifies tables and moves files."""
