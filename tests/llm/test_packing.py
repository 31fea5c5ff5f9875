import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from lodestar.llm.packing import OpenWindows, best_fit, cut_texts, pack_pieces, sequences


def plain_best_fit(lengths, capacity):
    """Plain version: look through all open windows for each piece."""
    rooms, fills = [], []
    for i in np.argsort(-np.array(lengths), kind="stable").tolist():
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            rooms[rooms.index(min(fitting))] -= lengths[i]
        else:
            rooms.append(capacity - lengths[i])
    return sorted(capacity - r for r in rooms)


def test_pieces_take_the_tightest_window():
    rng = np.random.default_rng(4)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 400)
        windows, offsets = best_fit(lengths, capacity)
        assert sorted(np.bincount(windows, lengths).astype(int)) == plain_best_fit(lengths.tolist(), capacity)
        for w in set(windows.tolist()):
            own = sorted(zip(offsets[windows == w].tolist(), lengths[windows == w].tolist(), strict=True))
            assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own[:-1]]).tolist()
    assert best_fit(np.empty(0, np.int64), 5)[0].tolist() == []
    opened = OpenWindows(8)
    opened.add(3, 8)
    assert opened.take(9 - 1) == (3, 8) and opened.take(1) is None


def test_sequences_give_every_text_back(spark):
    texts = [None, "", "word " * 700, "ein Satz, noch ein Satz", "x " * 64 * 3] + [f"text {i} " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (1, ""), (None, "no id")], "doc_id bigint, text string")
    docs = docs.selectExpr("doc_id as name", "text as body", "1 as piece", "2 as length")
    pieces = cut_texts(docs, 64, "name", "body")
    packed = pack_pieces(pieces.drop("token_ids"), 64, group=50)
    rows = packed.collect()
    held = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in sequences(pieces, packed).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        part = held[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and len(part) == r.length
        filled = len(held[r.sequence_id])
        assert r.padded_length == (filled if filled.bit_count() == 1 else 64)
        if r.doc_id != 1:
            found.setdefault(r.doc_id, []).extend(part.tolist())
    for i, text in [*enumerate(texts), (None, "no id")]:
        if i != 1:
            assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert sum(r.doc_id == 1 for r in rows) == 2
    assert sum(map(len, held.values())) == sum(r.length for r in rows)
    assert pack_pieces(cut_texts(docs.limit(0), 64, "name", "body"), 64).count() == 0
