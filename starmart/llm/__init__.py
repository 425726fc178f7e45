"""Text corpus preprocessing for language model training.

Each operator has its own module, and :mod:`starmart.llm.jobs` applies them to a directory of
corpus tables. Nothing else in the library imports this package.
"""
