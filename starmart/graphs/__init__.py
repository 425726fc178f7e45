"""Page view graphs: articles linked by reader transitions, and accounts linked by shared devices.

The iterative algorithms checkpoint their state to shared scratch storage. This truncates lineage,
so losing an executor only recomputes the iterations since the last checkpoint.
"""
