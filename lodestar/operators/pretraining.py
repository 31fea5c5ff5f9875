"""Pre-training examples from sentence corpora: segment pairs, order labels and masked tokens.

Per document, consecutive sentences are packed into chunks of up to
``max_len - 3`` tokens; each chunk is cut at a random sentence boundary into
segments A and B, and half of the pairs are swapped (label 1 = swapped). About
15% of the tokens (at most ``max_masks``, if given) are chosen for prediction: 80% become
``[MASK]``, 10% a random token of the same document, 10% stay. Each document
is processed ``copies`` times with new random choices. The random generator is
seeded from the document id and copy number, so a retried task produces the
same examples. Documents are packed independently, one row each, inside
Arrow batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MASK = "[MASK]"


def _rng(doc_id: str, copy: int, seed: int) -> np.random.Generator:
    h = hashlib.blake2b(f"{seed}:{doc_id}:{copy}".encode(), digest_size=8).digest()
    return np.random.default_rng(int.from_bytes(h, "little"))


def document_examples(doc_id, sentences, copy, max_len=512, max_masks=None, mask_rate=0.15, seed=42):
    rng = _rng(doc_id, copy, seed)
    target = max_len - 3
    chunks, cur, cur_len = [], [], 0
    for s in sentences:
        rest = list(s)
        while rest:  # what a chunk has no room for begins the next one
            piece, rest = rest[:target - cur_len], rest[target - cur_len:]
            cur.append(piece)
            cur_len += len(piece)
            if cur_len == target:
                chunks.append(cur)
                cur, cur_len = [], 0
    if cur:
        chunks.append(cur)
    vocab = [t for s in sentences for t in s] or [MASK]
    out = []
    for k, chunk in enumerate(chunks):
        if len(chunk) >= 2:
            cut = int(rng.integers(1, len(chunk)))
            a = [t for s in chunk[:cut] for t in s]
            b = [t for s in chunk[cut:] for t in s]
        else:
            toks = chunk[0]
            cut = int(rng.integers(1, len(toks))) if len(toks) > 1 else 1
            a, b = toks[:cut], toks[cut:]
        swapped = bool(rng.random() < 0.5)
        if swapped:
            a, b = b, a
        tokens = a + b
        n_mask = max(1, int(round(len(tokens) * mask_rate)))
        if max_masks is not None:
            n_mask = min(max_masks, n_mask)
        pos = np.sort(rng.choice(len(tokens), size=min(n_mask, len(tokens)), replace=False))
        masked = list(tokens)
        labels = []
        for p in pos:
            labels.append(tokens[p])
            r = rng.random()
            if r < 0.8:
                masked[p] = MASK
            elif r < 0.9:
                masked[p] = vocab[int(rng.integers(len(vocab)))]
        out.append((doc_id, copy, k, len(a), masked, [int(p) for p in pos], labels, int(swapped)))
    return out


def pretraining_examples(docs: DataFrame, copies: int = 5, max_len: int = 512, max_masks: int | None = None,
                         seed: int = 42) -> DataFrame:
    """``docs``: (doc_id, sentences array<array<string>> in order) -> one row per example."""
    names = ["doc_id", "copy", "example_no", "len_a", "tokens", "mask_positions", "mask_labels", "swapped"]
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only one document at a time becomes Python text, and its examples leave before the next ones are made.
        for batch in batches:
            for doc_id, sentences in zip(*batch.columns, strict=True):
                doc_id, sentences = doc_id.as_py(), sentences.as_py()
                for copy in range(copies):
                    rows = document_examples(doc_id, sentences, copy, max_len, max_masks, seed=seed)
                    for start in range(0, len(rows), 500):
                        columns = zip(*rows[start:start + 500], strict=True)
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return docs.select("doc_id", "sentences").mapInArrow(
        run, "doc_id string, copy int, example_no int, len_a int, tokens array<string>, "
             "mask_positions array<int>, mask_labels array<string>, swapped int")
