r"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

The sorted vocabulary is read once for all words that are looked up. Each keeps
three cells of its row in the edit matrix, those within one place of the
diagonal. Rows belong to a prefix, so the next word goes on from the row of the
longest prefix that it shares with the last one. At each prefix only those words
stay in play whose cells allow one edit; if none does, all words that share the
prefix are skipped.

Lists too long for one task are split. Two words of one edit agree before and
after it, so words are divided by what lies outside of a stretch in which the
edit may be, and the stretch is halved until the lists are short enough. No pair
is lost, and each is found in one list only.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, map_texts, saved

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
FAR = 9  # more than one edit
BLOCK = 1_000_000  # pairs of a word and a place in the list that are finished together


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip: int = 97,
                min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Words of whole texts with typing slips, and how often each occurs: ``word, n``.

    Words are runs of Latin letters, A-Z in lower case. In a document, one word
    in ``slip`` loses a letter, always the same for the same document and word;
    ``slip=0`` leaves words as they are. Null texts have no words; a missing id
    counts as an empty one. Words under ``min_chars`` characters or ``min_count``
    occurrences are left out.
    """
    def count(ids, texts):
        total = Counter()
        for i, text in zip(ids, texts, strict=True):
            words = Counter(RUNS.findall((text or "").encode().lower().decode()))
            if slip:
                start = zlib.crc32(f"{'' if i is None else i}:".encode())
                for word, n in words.items():
                    key = zlib.crc32(word.encode(), start)
                    if key % slip == 0:
                        at = key % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
            else:
                total.update(words)
        held = [(w, n) for w, n in total.items() if len(w) >= min_chars]
        return {"word": [w for w, _ in held], "n": [n for _, n in held]}

    return (map_texts(id_and_text(docs, id_col, text_col), "word string, n bigint", count)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _common(a: str, b: str) -> int:
    """Length of the prefix that two words share."""
    for k, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return k
    return min(len(a), len(b))


def _step(rows: np.ndarray, codes: np.ndarray, words: np.ndarray, depth: int, letter: np.ndarray | int) -> np.ndarray:
    """Cells of the next matrix row: ``rows`` holds those left of, on and right of the diagonal."""
    left = np.minimum(rows[0] + (codes[words, depth] != letter), rows[1] + 1)
    middle = np.minimum(np.minimum(rows[1] + (codes[words, depth + 1] != letter), rows[2] + 1), left + 1)
    right = np.minimum(rows[2] + (codes[words, depth + 2] != letter), middle + 1)
    return np.stack([left, middle, right])


def one_edit(words: list[str], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs at a distance of exactly one edit: places of an asked and of any word in the sorted list.

    ``asked`` holds places of the list, in ascending order.
    """
    n, longest = len(words), max(map(len, words), default=0)
    # A place in front and some behind keep the cells beside the diagonal inside of the table.
    letters = np.frombuffer("".join(w.ljust(longest, "\0") for w in words).encode("utf-32-le"), np.int32).reshape(n, longest)
    codes = np.zeros((n, longest + 4), np.int32)
    codes[:, 1:longest + 1] = letters
    sizes = np.fromiter(map(len, words), np.int64, n)
    shared = [0, *map(_common, words, words[1:]), 0]
    root = np.repeat(np.array([[FAR], [0], [1]], np.int8), len(asked), 1)
    path = [(asked, root)]  # for each prefix of the current word, the words still in play and their cells
    waiting, held, found = [], 0, []

    def finish() -> None:
        """Follow what is left of the listed words, whose further letters no other word shares."""
        who = np.concatenate([w for w, _, _, _ in waiting])
        rows = np.concatenate([r for _, r, _, _ in waiting], 1)
        at = np.repeat([i for _, _, i, _ in waiting], [len(w) for w, _, _, _ in waiting])
        depth = np.repeat([d for _, _, _, d in waiting], [len(w) for w, _, _, _ in waiting])
        while len(who):
            over = depth == sizes[at]
            cell = sizes[who] - sizes[at] + 1
            ends = over & (cell >= 0) & (cell <= 2)
            ends[ends] = rows[cell[ends], np.flatnonzero(ends)] == 1
            found.append((who[ends], at[ends]))
            who, rows, at, depth = who[~over], rows[:, ~over], at[~over], depth[~over]
            rows = _step(rows, codes, who, depth, codes[at, depth + 1])
            near = rows.min(0) <= 1
            who, rows, at, depth = who[near], rows[:, near], at[near], depth[near] + 1

    i = 0
    while i < n:
        del path[shared[i] + 1:]
        # Rows are kept for the prefix that this word shares with the next one; the rest of it is its own.
        keep = max(shared[i], shared[i + 1])
        while len(path) <= keep and len(path[-1][0]):
            who, rows = path[-1]
            rows = _step(rows, codes, who, len(path) - 1, codes[i, len(path)])
            near = rows.min(0) <= 1
            path.append((who[near], rows[:, near]))
        who, rows = path[-1]
        if len(who):
            waiting.append((who, rows, i, len(path) - 1))
            held += len(who)
            if held > BLOCK:
                finish()
                waiting, held = [], 0
            i += 1
        else:
            depth = len(path) - 1
            i += 1
            while i < n and shared[i] >= depth:
                i += 1
    if waiting:
        finish()
    pairs = [*zip(*found, strict=True)] if found else [[np.empty(0, np.int64)]] * 2
    return np.concatenate(pairs[0]), np.concatenate(pairs[1])


def near_words(words: DataFrame, most: int = 20_000) -> DataFrame:
    """All pairs of words (``word, n``) that are one edit apart, both ways: ``word, near, near_n``.

    ``most``: longer lists are split as long as the place of the edit can be narrowed down.
    """
    # A list holds words of ``size`` and one less letters; the edit follows ``low`` to ``high`` letters.
    lists = (saved(words.select("word", "n"), "vocabulary")
             .select("*", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("size"))
             .select("*", F.lit(0).alias("low"), (F.col("size") - 1).alias("high")))
    outside = ["size", "low", "high", "before", "behind"]
    done = []
    while True:
        keyed = lists.select("word", "n", "size", "low", "high", F.expr("left(word, low)").alias("before"),
                             F.expr("right(word, size - 1 - high)").alias("behind"))
        counts = keyed.groupBy(*outside).agg(F.count("*").alias("held"))
        long = saved(counts.where((F.col("held") > most) & (F.col("high") - F.col("low") > 1)), "long-lists")
        if not long.limit(1).count():
            return _pairs(keyed if not done else keyed.unionByName(_all(done)), outside)
        done.append(saved(keyed.join(long, outside, "left_anti"), "short-lists"))
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        lists = saved(keyed.join(long, outside, "left_semi").select("word", "n", "size", F.inline(halves)), "split-lists")


def _all(parts: list[DataFrame]) -> DataFrame:
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total


def _pairs(lists: DataFrame, outside: list[str]) -> DataFrame:
    """Search each list; many short ones share a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key = [], None
        for batch in batches:
            for row in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns), strict=True):
                if row[:5] != key:
                    yield from pairs(key, rows)
                    rows, key = [], row[:5]
                rows.append(row[5:])
        yield from pairs(key, rows)

    def pairs(key, rows):
        if len(rows) < 2:
            return
        size, low, high = key[:3]
        # What all words share in front and behind makes no difference to their distance.
        own = lambda row: row[0][low:len(row[0]) - (size - 1 - high)]
        rows.sort(key=own)
        words = [w for w, _ in rows]
        a, b = one_edit([*map(own, rows)], np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)) == size))
        out = []
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            # A doubled letter can have its edit in two places; the list of the last one counts.
            at = min(_common(words[i], words[j]), size - 1)
            if low <= at < high or at == high == size - 1:
                out.append((words[i], *rows[j]))
                if len(words[j]) < size:
                    out.append((words[j], *rows[i]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["word", "near", "near_n"])

    return (lists.select(*outside, "word", "n").repartition(*outside).sortWithinPartitions(*outside)
            .mapInArrow(search, "word string, near string, near_n bigint"))


def group_variants(words: DataFrame, factor: int = 2, most: int = 20_000) -> DataFrame:
    """Each word's form and root: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit away (the first of equals), if it
    occurs at least ``factor`` times as often, else null; ``root`` is where forms
    lead, the word itself if it has none. ``words`` has one row for each word
    with its count ``n``.
    """
    first = F.min(F.struct((-F.col("near_n")).alias("near_n"), "near"))
    near = near_words(words, most).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    forms = saved(words.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(-F.col("best.near_n") >= factor * F.col("n"), F.struct(
            F.col("best.near").alias("form"), (-F.col("best.near_n")).alias("form_n"))).alias("_form"))
        .select("word", "n", "n_near", "_form.form", "_form.form_n"), "forms")
    # Counts grow from form to form, so the way to a root is short and has no circle; each step doubles what is covered.
    ways = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = saved(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "roots")
        if not ways.where("moved").limit(1).count():
            break
        ways = ways.drop("moved")
    return (forms.join(ways.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
