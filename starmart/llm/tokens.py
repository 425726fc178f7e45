"""Exact token counts for every prefix of a text, and column expressions that query them.

:func:`prefix_token_counts` applies the BPE merges once and returns an array that can be stored
with the text. The other functions are native Spark expressions over that array, so changing the
context length or token budget never requires re-tokenizing.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    left,
    lit,
    nullifzero,
    reverse,
    size,
    transform,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.llm.corpus import sanitize_text
from starmart.llm.prefix_bpe import PrefixTokenCounter, validate_tokenizer_config
from starmart.llm.tasks import make_batch_udf

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BATCH_BYTES = 3 * 2**20


def prefix_token_counts(
    spark: SparkSession, text: ColumnOrName = "text", tokenizer_file: str | None = None
) -> Column:
    """Return an array whose element ``i`` is the token count of the first ``i`` code points.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or
    empty text gives ``[0]``. Rows are processed independently. The tokenizer file (by default,
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``) is read on the driver and broadcast to executors.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    validate_tokenizer_config(json.loads(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def count_tokens(texts: list[str]) -> list:
        return _get_token_counter(broadcast_definition.value).prefix_counts(texts)

    return make_batch_udf(spark, count_tokens, "array<int>", BATCH_BYTES)(
        sanitize_text(text)
    )


def total_tokens(counts: ColumnOrName) -> Column:
    """Return the token count of the full text."""
    return element_at(as_column(counts), -1).cast("bigint")


def tokens_in_prefix(counts: ColumnOrName, prefix_length: Column | int) -> Column:
    """Return the token count of the first ``prefix_length`` code points."""
    index = least(lit(prefix_length), size(as_column(counts)) - 1).cast("int")
    return get(as_column(counts), index).cast("bigint")


def longest_prefix_within(counts: ColumnOrName, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix within the token budget.

    Counts are not monotonic, as a whole word can have fewer tokens than its prefix. This therefore
    finds the last prefix that fits instead of stopping at the first that does not.
    """
    counts = as_column(counts)
    within_budget = transform(counts, lambda count: count <= budget)
    position_from_end = when(total_tokens(counts) <= budget, 1).otherwise(
        nullifzero(array_position(reverse(within_budget), True))
    )
    return size(counts) - position_from_end


def truncate_to_budget(
    text: ColumnOrName, counts: ColumnOrName, budget: Column | int
) -> Column:
    """Truncate the text to the longest prefix within the token budget."""
    return left(sanitize_text(text), longest_prefix_within(counts, budget).cast("int"))


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> PrefixTokenCounter:
    return PrefixTokenCounter(definition)
