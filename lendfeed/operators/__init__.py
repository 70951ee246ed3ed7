"""DataFrame transformations used by the jobs. None of them modifies a stored table."""
