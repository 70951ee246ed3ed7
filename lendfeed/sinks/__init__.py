"""Delivery of profile batches to a receiver."""
