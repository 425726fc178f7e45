"""Deterministic pseudorandom values derived by hashing a row's key.

``rand(seed)`` depends on partitioning, so its values can change on a rerun or task retry. These
values depend only on the seed, a salt and the key.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, sha2, when

from starmart.functions.columns import ColumnOrName, as_column
from starmart.functions.keys import hex_prefix_to_int

DEFAULT_SEED = 42


def draw(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash a key to a uniform value in [0, 1). Different salts give independent values."""
    digest = sha2(concat(lit(f"{seed}:{salt}:"), as_column(key).cast("string")), 256)
    return hex_prefix_to_int(digest, 8) / lit(float(16**8))


def uniform_integer(unit: Column, below: int) -> Column:
    """Scale a uniform draw to an integer from 0 to ``below - 1``."""
    return floor(unit * below)


def uniform_amount(unit: Column, maximum: float, places: int) -> Column:
    """Scale a uniform draw to a double in [0, ``maximum``], rounded half up to ``places`` decimals.

    A draw has only 32 bits, so this is exact and avoids the decimal conversion in ``F.round``.
    """
    return floor(unit * (maximum * 10**places) + 0.5) / lit(10.0**places)


def flag(
    unit: Column, threshold: float = 0.5, above: Any = 1, otherwise: Any = 0
) -> Column:
    """Map a uniform draw to ``above`` with probability ``1 - threshold``, else ``otherwise``."""
    return when(unit > threshold, lit(above)).otherwise(lit(otherwise))
