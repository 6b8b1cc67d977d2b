"""Reading the rank file of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

#: How texts are split before encoding: English contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank: one line each, the bytes in base64 and the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
