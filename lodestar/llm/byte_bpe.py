"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves: short leaves are encoded on their own, and two
neighbours are joined by encoding only a small window around their border
again. The window grows on either side until it ends at an *anchor*, a place
where a letter is followed by a character that is no letter. No match of the
split pattern runs across an anchor, and none before it depends on what comes
after, so the tokens outside the window are those of the whole text. Joining
is associative: any tree over the same text gives the same tokens.

Decoding concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
from pyspark.sql import DataFrame

from lodestar.llm.common import add_column, id_and_text, map_texts

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Letters of long standing (Latin, Greek, Cyrillic, Kana, Han, Hangul), on which all Unicode versions agree.
LETTER = "A-Za-zÀ-ÖØ-öø-ȳα-ρА-яぁ-ゔァ-ヺ一-龥가-힣"
ANCHOR = re.compile(f"(?<=[{LETTER}])(?=[\\x00-\\x40\\x5b-\\x60\\x7b-\\x7f])")


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeBpe:
    """Encodes and decodes with one rank table; travels to tasks as its ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = 2048):
        self.ranks, self.pattern, self.leaf_chars = ranks, pattern, leaf_chars
        self._leaf = self._bytes = None

    def __getstate__(self):
        return self.__dict__ | {"_leaf": None, "_bytes": None}

    def leaf(self, text: str) -> list[int]:
        if self._leaf is None:
            import tiktoken

            self._leaf = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks,
                                           special_tokens={}).encode_ordinary
        return self._leaf(text)

    def token_bytes(self) -> dict[int, bytes]:
        if self._bytes is None:
            self._bytes = {rank: token for token, rank in self.ranks.items()}
        return self._bytes

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.leaf(text[start:end])
        middle = (start + end) // 2
        return self.join(text, start, middle, end, self._encode(text, start, middle),
                         self._encode(text, middle, end))

    def join(self, text: str, start: int, middle: int, end: int,
             left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its parts before and after ``middle``."""
        a, b = self._anchor_before(text, start, middle), self._anchor_after(text, middle, end)
        keep = len(left) - self._count(reversed(left), text[a:middle])
        skip = self._count(right, text[middle:b])
        return left[:keep] + self.leaf(text[a:b]) + right[skip:]

    def _anchor_before(self, text: str, start: int, middle: int) -> int:
        width = 32
        while middle - width > start:
            # The character at the anchor must lie left of the border too.
            found = [m.start() for m in ANCHOR.finditer(text, middle - width, middle) if m.start() < middle]
            if found:
                return found[-1]
            width *= 2
        return start

    def _anchor_after(self, text: str, middle: int, end: int) -> int:
        width = 32
        while middle + width < end:
            # The letter before the anchor must lie right of the border too.
            found = ANCHOR.search(text, middle + 1, middle + width)
            if found and found.start() < middle + width:
                return found.start()
            width *= 2
        return end

    def _count(self, tokens, part: str) -> int:
        """How many of ``tokens``, from their start, make up the bytes of ``part``."""
        size, n, table = len(part.encode()), 0, self.token_bytes()
        for token in tokens:
            if size == 0:
                break
            size -= len(table[token])
            n += 1
        assert size == 0, "an anchor lies within a token"
        return n

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self.leaf_chars:
            return b"".join(map(self.token_bytes().__getitem__, tokens))
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _tokenizer(docs: DataFrame, ranks: str | None):
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.sparkSession.sparkContext.broadcast(TreeBpe(read_ranks(path)))  # one vocabulary: fixed size


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: str | None = None) -> DataFrame:
    """Encode whole texts: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(value, "<u4")``). ``ranks`` is the path of a rank file;
    by default that of the 50k vocabulary in the folder ``TOKENIZER_DIR``.
    A null or empty text has no tokens; repeated rows are encoded each.
    """
    shared = _tokenizer(docs, ranks)

    def encode(ids, texts):
        tokens = [np.array(shared.value.encode(t or ""), dtype="<u4") for t in texts]
        return {"doc_id": ids, "n_tokens": [len(t) for t in tokens], "token_ids": [t.tobytes() for t in tokens]}

    kind = docs.select(id_col).dtypes[0][1]
    return map_texts(id_and_text(docs, id_col, text_col), f"doc_id {kind}, n_tokens bigint, token_ids binary", encode)


def decode_tokens(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add the column ``decoded``, the UTF-8 bytes that ``token_ids`` stand for (null for null ids)."""
    shared = _tokenizer(encoded, ranks)
    return add_column(encoded, "token_ids", "decoded", "binary", lambda rows: [
        None if t is None else shared.value.decode(np.frombuffer(t, "<u4").tolist()) for t in rows])
