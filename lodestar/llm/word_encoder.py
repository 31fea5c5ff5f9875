"""Token ids of a word-level subword tokenizer, with every different word encoded once.

Texts are split at white space by Arrow, which also finds the different words of
a batch. Only words not met before go through the tokenizer; the ids of whole
texts are then put together with NumPy.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words of Latin letters, digits and signs. Their pieces are found here, those of other words by the tokenizer.
LATIN = re.compile("[\x21-\x7e\xa1-\xac\xae-ɏ]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def definition(path: str | None = None) -> str:
    """A ``tokenizers`` JSON file, by default the 49k word vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class _Pieces(dict):
    """Packed token ids of the pieces of words, each found when it is first asked for."""

    def __init__(self, model, dtype: np.dtype):
        self.model, self.kind = model, dtype.char
        self.letters = {b: letter for b, letter in enumerate(byte_letters()) if ord(letter) != b}

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        found = self[piece] = array(self.kind, [t.id for t in self.model.tokenize(letters)]).tobytes()
        return found


class WordEncoder:
    """Encodes with a tokenizer whose tokens never span white space.

    Most different words are rare, so a limit on the remembered ones bounds the
    memory at little cost: beyond it, only those of the latest texts are kept,
    which hold the frequent words. Special tokens' strings in a text are ordinary text.
    """

    def __init__(self, definition: str, remembered: int = 250_000):
        self.definition, self.remembered = definition, remembered
        self._tokenizer = None

    def __reduce__(self):
        return WordEncoder, (self.definition, self.remembered)

    def _start(self) -> None:
        import regex
        from tokenizers import Tokenizer

        self._tokenizer, self._pattern, self._known = Tokenizer.from_str(self.definition), None, {}
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._pieces = _Pieces(self._tokenizer.model, self.dtype)
        match json.loads(self.definition)["pre_tokenizer"]:
            case {"pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}:
                self._pattern = regex.compile(pattern)

    def _learn(self, words: list[str]) -> None:
        latin = [w for w in words if self._pattern and LATIN.fullmatch(w)]
        text, piece = " ".join(latin), self._pieces.__getitem__
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        for word, plain in zip(latin, text.split(" ") if latin else (), strict=True):
            self._known[word] = b"".join(map(piece, self._pattern.findall(plain)))
        for word in {*words}.difference(latin):
            self._known[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text begins and ends; a null text has none."""
        if self._tokenizer is None:
            self._start()
        if len(self._pieces) > self.remembered:
            self._pieces.clear()
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        new = [w for w in distinct if w not in self._known]
        if new:
            self._learn(new)
        packed = pa.array([*map(self._known.__getitem__, distinct)], pa.large_binary()).take(coded.indices)
        if len(self._known) > self.remembered:
            self._known = {w: self._known[w] for w in distinct}
        _, offsets, data = packed.buffers()
        ends = np.frombuffer(offsets, np.int64, len(packed) + 1)[words.offsets.to_numpy()] // self.dtype.itemsize
        return np.frombuffer(data or b"", self.dtype, int(ends[-1])), ends
