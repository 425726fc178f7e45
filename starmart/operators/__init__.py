"""DataFrame transforms that are independent of the catalog.

Each takes a DataFrame as its first argument, so it chains with ``DataFrame.transform``, and each
handles skewed data where a single key holds a large share of the rows.
"""
