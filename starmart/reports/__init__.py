"""Analytical reports on advertising, revenue, content and audience.

Window functions run over logs pre-aggregated by day, week or another calendar unit, so their
partitions stay small regardless of how much traffic one ad, article or reader has.
"""
