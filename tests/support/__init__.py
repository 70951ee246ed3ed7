"""Test helpers: input builders, row comparisons, and unoptimized reference implementations of the jobs."""
