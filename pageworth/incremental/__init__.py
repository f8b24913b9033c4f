"""Incrementally maintained results that match a full recompute, regardless of row arrival order.

Daily refreshes, backfills and streaming jobs all use these classes, one numbered batch at a time.
"""
