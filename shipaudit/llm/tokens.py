"""Fast exact byte-level BPE ids for whole documents.

The tokenizer's splitting never joins a word to the text before the single
space that precedes it, so a text may be cut before every space that is
followed by a non-space character, and the ids of the pieces joined.  Most
pieces repeat, so each worker keeps the ids of pieces it has seen and encodes
only new ones.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

import tiktoken

#: How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?= \S)")
#: Pieces whose ids a worker keeps; beyond that it starts afresh.
KEPT_PIECES = 500_000


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class CachedTokenizer(dict):
    """Maps pieces of text to token ids as little-endian 32-bit integers, filling itself on demand.

    ``ranks`` is a file of base64 tokens and their ids.  The JSON file of the
    same name lists added tokens, such as the end of a text; where their strings
    stand in a text, they get their own ids, as in the tokenizers library.
    """

    def __init__(self, ranks: str):
        super().__init__()
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}
        )._core_bpe.encode_ordinary
        with open(os.path.splitext(ranks)[0] + ".json", encoding="utf-8") as described:
            added = json.load(described)["added_tokens"]
        self._added = {token["content"]: array("I", [token["id"]]).tobytes() for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else None

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self._encode(piece)).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if len(self) > KEPT_PIECES:
            self.clear()
        if self._split_added and any(token in text for token in self._added):
            parts = self._split_added(text)
            return b"".join(self._added[part] if i % 2 else self._plain_ids(part) for i, part in enumerate(parts))
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if _SPACES.search(text):
            pieces = _CUT.split(text)
        else:
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        return b"".join(map(self.__getitem__, pieces))
