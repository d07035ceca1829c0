"""Token ids of a byte-level BPE tokenizer file, computed in batches on the executors."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space this long may overflow the fast tokenizer's stack.
LONG = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG}}}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """Encodes texts as the ``tokenizers`` library does with the same file, several times faster.

    Texts that hold one of the file's special tokens, or a very long run of white space, are left to
    that library.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        model = json.loads(definition)
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special) or (len(text) >= LONG and LONG_SPACE.search(text)):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(2)
def tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer for each Python worker."""
    return ByteTokenizer(definition)
