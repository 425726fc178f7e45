"""Warehouse maintenance: history, late-arriving data, restatements, erasure and exports."""
