"""Predictive models trained on the logs, as learned counterparts of the synthetic measures.

Each model is trained only on data received before a cutoff and scored on later data, so its
predictions can be compared with actual outcomes.
"""
