"""Convert text to NumPy arrays of Unicode code points for character-level models."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, of letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)
