"""Reports, audits and models over the feeds and stored tables. Each takes DataFrames and returns a DataFrame.

Window functions never run on raw rows. Rows are first aggregated, with a map-side combine, into groups bounded by
the number of dates or the ten stages, so skew from a pooled account or a shared loan cannot overload a task.
"""
