"""Byte-pair token ids inside Spark tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark.sql import SparkSession

#: The rank file of the 50k byte-level vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Its special token, the one after the ranks.
SPECIAL = {"<|endoftext|>": 50256}

#: How that vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a rank file (under 2 MB), so that only the driver needs it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, kept by the Python worker.

    Use ``encode_text``, as text that spells the special token becomes that token.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text."""
    return tokenizer.encode(text, allowed_special="all") if "<|" in text else tokenizer.encode_ordinary(text)
