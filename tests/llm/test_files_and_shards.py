import gzip
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lodestar.llm.sharding import assign_shards
from lodestar.llm.token_records import index_tokens, read_document, write_tokens
from lodestar.llm.warc import read_archives, record_bytes, salvage, write_archives
from lodestar.llm.word_encoder import WordEncoder, definition
from lodestar.session import run_dir


def test_pages_come_back_and_copies_are_revisits(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 30
    rows = [(3, "http://a/ b\n", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "x")]
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(rows) and all(r.problem is None for r in got.values())
    for i, _, html in rows:
        r = got[f"urn:page:{'' if i is None else i}"]
        data = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.record_type == ("revisit" if i == 3 else "response") and r.refers_to == ("urn:page:1" if i == 3 else None)
        assert r.payload is None if i == 3 else bytes(r.payload) == data


def test_reader_goes_on_after_damaged_records():
    # Deliberately damaged archives, made up for this test.
    members = [record_bytes(f"r{k}", "u", b"x" * 50 * k, hashlib.sha256(b"x" * 50 * k).hexdigest(), None, "d") for k in range(6)]
    broken = bytearray(b"".join(members))
    at = len(members[0]) + len(members[1]) + 40
    broken[at:at + 5] = b"\0\0\0\0\0"
    found = list(salvage(bytes(broken[:-10])))
    assert [r.get("record_id") for r in found] == ["r0", "r1", None, "r3", "r4", None]
    gaps = [r for r in found if "problem" in r]
    assert (gaps[0]["offset"], gaps[0]["length"]) == (len(members[0]) + len(members[1]), len(members[2]))
    plain = b"junk" + b"".join(map(gzip.decompress, members))
    assert [r.get("record_id") for r in salvage(plain)] == [None, "r0", "r1", "r2", "r3", "r4", "r5"]
    assert list(salvage(b"")) == []


def test_token_files_hold_what_the_library_gives(spark):
    texts = ["The THE it's 42", None, "", "é é ñ 中文 \x1c <|endoftext|> \xa0x", "word " * 3000, "n\n\n\tt"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(None, "no id")], "doc_id bigint, text string")
    path = run_dir(spark, "test-tokens")
    write_tokens(docs, path, file_bytes=5000)
    index = sorted(index_tokens(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    start, by_id = 0, {9 - i: t for i, t in enumerate(texts)} | {None: "no id"}
    assert [r.doc_id for r in index] == [None, 4, 5, 6, 7, 8, 9]
    for r in index:
        ids = tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            doc_id, found = read_document(f.read(r.length))
        assert doc_id == r.doc_id and found.tolist() == ids


def test_shards_are_even_and_keep_small_groups_together(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(5000 + i, "copy" * 50) for i in range(1500)]
    rows += [(None, None), (None, "x"), (1, "x" * 37)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = assign_shards(docs, 7, bundle_groups=100, fan_in=3).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    small = got[(got["size"] != 208) & (got["size"] > 8)]
    assert (small.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_copies_stay_together_up_to_a_fair_share(spark):
    rows = [(i, f"{i} " + "x" * (i * 37 % 900)) for i in range(3000)]
    rows += [(5000 + 1000 * g + i, f"copy {g} " * 30) for g in range(5) for i in range(300 + 40 * g)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for groups in (100, 50_000):
        got = assign_shards(docs, 7, bundle_groups=groups, fan_in=3).toPandas()
        sizes = got.groupby("shard")["size"].sum()
        assert len(got) == len(rows) and len(sizes) == 7 and sizes.max() - sizes.min() < 0.001 * sizes.mean()
        assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_few_words_are_remembered_after_each_text():
    texts = [f"the word{n} and the other{n}, once" for n in range(9)]
    short, long = WordEncoder(definition(), 5), WordEncoder(definition())
    for text in texts * 2:
        ids = [e.encode(pa.array([text]))[0].tolist() for e in (short, long)]
        assert ids[0] == ids[1] and len(short._known) <= 5
    assert len(long._known) == 21
