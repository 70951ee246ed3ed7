"""Structured Streaming versions of the incremental jobs.

Each function starts and returns a query. Without an ``interval``, the query processes all available data and stops,
which suits scheduled runs. With one, such as ``"5 minutes"``, it keeps running on that trigger interval. Restarting
with the same ``checkpoint`` resumes where it stopped. No event-time watermark is set, because the lender's reports
arrive days late and late data must never be dropped.
"""
