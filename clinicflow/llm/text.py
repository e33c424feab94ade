"""What the operators share: reading document tables and cutting texts at white space."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""Unicode's white space, as the tokenizers library reads ``\\s``."""

CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
"""A word with the white space before it, or the white space that ends a text."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(docs: DataFrame, column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def kept_in_worker(make: Callable, *arguments: str) -> Any:
    """What ``make`` returns, kept from task to task of a Python worker until another operator keeps something.

    Operators remember words this way; one at a time may do so, or their memories would add up.
    """
    return make(*arguments)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total
