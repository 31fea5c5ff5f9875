"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are brought to *templates*: every number, every name (capitalised
words in a row) and every unit of measure becomes a typed placeholder, other words lose case and
punctuation. The first word of a sentence is capitalised whether it is a name or
not, so each text is read twice: with such words as they are, and with those as
names that do not commonly open a sentence. Windows of template words are joined by their
hashes. A document holds an item if the item's windows, in order and with at most
a few words added or missing between them, cover enough of it and if the slots agree: wherever the item repeats a value, the document
repeats the one that stands in its place. Different values of the item may be
equal in the document, as small numbers often are by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import bit_marks, id_and_text, map_texts, marked, saved

# Units of measure and money, singular and plural, as they follow or hold numbers.
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce
ounces pound pounds ton tons ml cl l liter liters litre litres gallon gallons second seconds minute minutes hour hours day
days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh""".split())
# Words that often open a sentence and are no names, in English, German, French and Spanish.
OPENERS = frozenset("""a about after all also although an and another any are as at because before both but by can could did
do does during each either every few find first for from given had has have he her here his how however i if in is it its
it's let many more most my next no not now of on once one only or other our she should since so some suppose than that the
their then there these they this those though to two under until was we were what what's when where whether which while who
whose why with without would yet you your
aber alle als am an auch auf aus bei bis da dann das dem den der des die dies diese dieser doch du durch ein eine einem einen
einer er es für hat ihr im in ist jede jeder kann man mit nach nicht noch nun nur ob oder seit sie sind so und uns vom von vor
wann war warum was welche wenn wer wie wir wo zu zum zur
après au aux avec ce ces cette chaque comme combien dans de des donc du elle elles en est et il ils je la le les leur lorsque
mais ne nous on or ou où par pour pourquoi quand que quel quelle qui sa sans ses si son sur tous un une vous
al antes aunque cada como cómo con cuando cuándo cuánto cuántos cuántas de del desde después dónde el ella ellas ellos en
entonces es esta este esto la las lo los más no nos o para pero por porque que qué quién se según si sin sobre son su sus
también todos un una unos y ya yo""".split())
NUMBER = r"^[-+]?[$€£]?\p{Nd}[\p{Nd}.,:/]*%?$"
EDGES = " \t\n.,;:!?\"'()[]{}«»„“”‚‘’…*_`"
SENTENCE_END = r"(?s)(?:[.!?:]|[.!?].)$"
SLOTS = ("<num>", "<name>", "<unit>")
NUM, NAME, UNIT = 1, 2, 3  # kinds of template words; 0 is an ordinary word
SLOT_HASHES = np.array([*map(xxhash.xxh3_64_intdigest, SLOTS)], np.uint64)
MARKS = 2**27  # bits that tell which windows may be of an item


class Words:
    """The words of some texts, one after another. What a word is by itself is found once for each different word."""

    def __init__(self, texts: list[str | None]):
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        raw = coded.dictionary
        word = pc.utf8_trim(raw, EDGES)
        low = pc.utf8_lower(word)
        flag = lambda found: found.to_numpy(zero_copy_only=False).astype(bool)
        number = flag(pc.match_substring_regex(word, NUMBER))
        capital = flag(pc.utf8_is_upper(pc.utf8_slice_codeunits(word, 0, 1))) & ~number
        goes_on = flag(pc.equal(pc.utf8_rtrim(raw, EDGES), raw))
        among = lambda known: flag(pc.is_in(low, pa.array(sorted(known), low.type)))
        self.lows = low.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.lows.tolist()), np.uint64, len(low))

        codes, lengths = coded.indices.to_numpy(), np.diff(split.offsets.to_numpy())
        filled = np.flatnonzero(flag(pc.not_equal(low, ""))[codes])
        self.codes = codes = codes[filled]
        self.text = np.repeat(np.arange(len(texts)), lengths)[filled]
        self.n_words = np.bincount(self.text, minlength=len(texts))
        self.place = np.arange(len(codes)) - np.repeat(np.cumsum(self.n_words) - self.n_words, self.n_words)
        follows = self.place > 0
        self.hashes = hashes[codes]
        self.number = number[codes]
        self.unit = among(UNITS)[codes] & _before(self.number) & follows
        self.capital = capital[codes] & ~self.unit
        # Punctuation ends a name. A sentence starts after an end sign or after signs that stand alone.
        self.goes_on = goes_on[codes]
        self.joins = flag(pc.equal(pc.utf8_ltrim(raw, EDGES), raw))[codes] & follows
        ends = flag(pc.match_substring_regex(raw, SENTENCE_END)) & ~goes_on
        self.starts = ~follows | _before(ends[codes]) | (np.diff(filled, prepend=-1) > 1)
        self.opener = among(OPENERS)[codes]

    def template(self, opening_names: bool = False) -> Template:
        """The template words. With ``opening_names``, a sentence's first word can be a name as well."""
        name = self.capital & (~self.starts | ~self.opener if opening_names else ~self.starts)
        first = np.flatnonzero(~(name & self.joins & _before(name & self.goes_on)))
        kind = np.where(name, NAME, np.where(self.unit, UNIT, np.where(self.number, NUM, 0)))[first]
        last = np.append(first[1:], len(name))
        # The words of a name count by their order.
        order = np.arange(len(name)) - np.repeat(first, last - first)
        values = np.add.reduceat(self.hashes * (2 * order + 1).astype(np.uint64), first) if len(first) else self.hashes
        return Template(self, first, last, kind, np.where(kind > 0, SLOT_HASHES[kind - 1], values), values)


@dataclass
class Template:
    """Template words of some texts: where each begins and ends among the words, its kind, and hashes to compare by."""

    words: Words
    first: np.ndarray
    last: np.ndarray
    kind: np.ndarray
    hashes: np.ndarray
    values: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``width`` template words within one text begin, and a 64-bit hash for each.

        Windows with fewer than three ordinary words say nothing without their
        values, as in a table of numbers, so for them the values are hashed.
        """
        if len(self.kind) < width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        out, held = _rolled(self.hashes, width), np.cumsum(np.append(0, self.kind > 0))
        bare = np.flatnonzero(held[width:] - held[:-width] > width - 3)
        out[bare] = ~_rolled(self.values, width, bare)
        text = self.words.text[self.first]
        at = np.flatnonzero(text[:len(out)] == text[width - 1:])
        return at, out[at].view(np.int64)

    def value(self, k: int) -> str:
        """What stands at a template word, in lower case."""
        return " ".join(self.words.lows[self.words.codes[self.first[k]:self.last[k]]])

    def slots(self, at: int, width: int) -> list[int]:
        """The template words of a window that are placeholders."""
        return (at + np.flatnonzero(self.kind[at:at + width])).tolist()


def _before(flags: np.ndarray) -> np.ndarray:
    """The flag of the word before each word."""
    return np.append(False, flags)[:-1]


def _rolled(hashes: np.ndarray, width: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A 64-bit hash for each window of ``width`` words, or for those that begin ``at`` some, from the words' hashes."""
    n, out = len(hashes) - width + 1, np.uint64(width)
    for k in range(width):
        out = (out ^ hashes[k:k + n][at]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def template(text: str | None, opening_names: bool = False) -> tuple[list[str], list[str], list[int]]:
    """Template words of a text, the value that stands in each of them and the number of words before it.

    The last list has one more entry, the number of words in the text.
    """
    found = Words([text]).template(opening_names)
    values = [*map(found.value, range(len(found.kind)))]
    kinds = [SLOTS[kind - 1] if kind else value for kind, value in zip(found.kind.tolist(), values, strict=True)]
    return kinds, values, [*found.first.tolist(), len(found.words.codes)]


def text_windows(texts: list[str | None], widths: list[int],
                 wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[Template, int, int, int, int]]:
    """Windows whose hashes are ``wanted``: template, width, begin, text and hash.

    Texts are read without and with names at sentence starts. A window that is
    the same in both comes once.
    """
    words = Words(texts)
    for width in widths:
        seen = set()
        for found in (words.template(), words.template(True)):
            at, hashes = found.windows(width)
            chosen = np.flatnonzero(wanted(hashes))
            at, hashes = at[chosen], hashes[chosen]
            first = found.first[at]
            for k, n, text, h in zip(at.tolist(), first.tolist(), words.text[first].tolist(), hashes.tolist(), strict=True):
                if (n, h) not in seen:
                    seen.add((n, h))
                    yield found, width, k, text, h


def slots_agree(item: list[str], found: list[str]) -> bool:
    """Whether equal values in the item's slots are equal in the text's; different ones may coincide there."""
    return len(set(zip(item, found, strict=True))) == len(set(item))


def chains(windows: list[tuple[int, int, int]], drift: int) -> list[list[int]]:
    """Link matched windows (place in the text, place in the item, end in the item) to occurrences.

    Windows are sorted. Those of an occurrence follow each other in text and
    item, and from one to the next the places differ by ``drift`` more or fewer
    words at most. Each window is in one chain, those that cover most come first.
    """
    shifts = sorted(range(-drift, drift + 1), key=abs)
    cover, before, latest = [], [], {}
    for n, (at, start, end) in enumerate(windows):
        best, link = end - start, None
        for shift in shifts:
            m = latest.get(at - start + shift)
            if m is not None and windows[m][0] < at and windows[m][1] < start:
                total = cover[m] + max(0, end - max(start, windows[m][2]))
                if total > best:
                    best, link = total, m
        cover.append(best)
        before.append(link)
        latest[at - start] = n
    out, used = [], set()
    for n in sorted(range(len(windows)), key=lambda n: -cover[n]):
        chain = []
        while n is not None and n not in used:
            used.add(n)
            chain.append(n)
            n = before[n]
        if chain:
            out.append(chain[::-1])
    return out


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", width: int = 8,
               min_cover_percent: int = 60, drift: int = 8) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, position, n_words, cover_percent, reworded``.

    ``position`` is the word at which the item begins in the document,
    ``n_words`` the item's length, ``cover_percent`` the share of its words that
    lie in matched windows, ``reworded`` whether a slot holds another value than
    in the item. Between two windows, up to ``drift`` words can be added or missing.
    Items of fewer than ``width`` template words are matched by one shorter window
    if they have five words at least, shorter ones not at all. Windows that hold
    little but numbers, names and units count only with the same values. Null texts
    hold nothing; rows without an id are not reported; repeated rows are reported once.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null and text is not null")
    kind = texts.dtypes[0][1]
    asked = id_and_text(items, item_id_col, item_text_col).where("doc_id is not null").dropDuplicates(["doc_id"])
    item_kind = asked.dtypes[0][1]

    def item_windows(ids, rows):
        out = {k: [] for k in ("item_id", "item_at", "item_end", "n_words", "width", "hash", "places", "item_values")}
        for i, text in zip(ids, rows, strict=True):
            words = Words([text])
            n_words = len(words.codes)
            if n_words < min(5, width):
                continue
            for found in (words.template(), words.template(True)):
                size = min(width, len(found.kind))
                for at, h in zip(*map(np.ndarray.tolist, found.windows(size)), strict=True):
                    slots = found.slots(at, size)
                    row = (i, found.first[at], found.last[at + size - 1], n_words, size, h,
                           found.first[slots].tolist(), [*map(found.value, slots)])
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
        return out

    wanted = saved(map_texts(asked, f"item_id {item_kind}, item_at int, item_end int, n_words int, width int, "
                                    "hash bigint, places array<int>, item_values array<string>", item_windows), "item-windows")
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect())  # at most ``width``
    shared = bit_marks(wanted, "hash", MARKS)

    def doc_windows(ids, rows):
        out = {k: [] for k in ("doc_id", "doc_at", "hash", "doc_values")}
        marks = shared.value
        for found, size, at, text, h in text_windows(rows, widths, lambda hashes: marked(marks, hashes)):
            out["doc_id"].append(ids[text])
            out["doc_at"].append(found.words.place[found.first[at]])
            out["hash"].append(h)
            out["doc_values"].append([*map(found.value, found.slots(at, size))])
        return out

    # Each word takes some 200 bytes while its text is read, so slices are small.
    found = map_texts(texts, f"doc_id {kind}, doc_at int, hash bigint, doc_values array<string>", doc_windows, 1_000_000)
    matches = found.join(wanted, "hash")

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        """All occurrences of one item in one document."""
        first, slots = rows.iloc[0], {}
        for at, start, end, places, a, b in zip(*(rows[c].tolist() for c in (
                "doc_at", "item_at", "item_end", "places", "item_values", "doc_values")), strict=True):
            slots.setdefault((at, start, end), []).extend(zip(places, a, b, strict=True))
        windows, out, taken = sorted(slots), [], set()

        def add(chain: list[int]) -> bool:
            """Report a chain; false if its slots do not agree."""
            covered, last = 0, 0
            for _, start, end in (windows[n] for n in chain):
                covered += max(0, end - max(last, start))
                last = max(last, end)
            cover = 100 * covered // int(first["n_words"])
            at, start, _ = windows[chain[0]]
            span = range(at, windows[chain[-1]][0] + 1)
            if cover < min_cover_percent or not taken.isdisjoint(span):
                return True
            pairs = sorted({pair for n in chain for pair in slots[windows[n]]})
            a, b = _own_values(pairs, int(first["n_words"]))
            if not slots_agree(a, b):
                return False
            taken.update(span)
            out.append([first["doc_id"], first["item_id"], at - start, first["n_words"], cover, a != b])
            return True

        for chain in chains(windows, drift):
            if not add(chain):
                # A stretch that was linked by chance must not hide the others.
                parts = {}
                for n in chain:
                    parts.setdefault(windows[n][0] - windows[n][1], []).append(n)
                if len(parts) > 1:
                    for part in parts.values():
                        add(part)
        return pd.DataFrame(out, columns=columns)

    columns = ["doc_id", "item_id", "position", "n_words", "cover_percent", "reworded"]
    return (matches.dropDuplicates(["doc_id", "item_id", "doc_at", "item_at", "hash"])
            .groupBy("doc_id", "item_id")
            .applyInPandas(judge, f"doc_id {kind}, item_id {item_kind}, position int, n_words int, cover_percent int, "
                                  "reworded boolean"))


def _own_values(pairs: list[tuple[int, str, str]], n_words: int) -> tuple[list[str], list[str]]:
    """Slot values of an item and a text, without names around the item that ran into its first or last one."""
    item, text, shortest = [], [], {}
    for _, a, b in pairs:
        shortest[a] = min(shortest.get(a, b), b, key=len)
    for place, a, b in pairs:
        for own in (a, shortest[a]):
            if (place == 0 and b.endswith(" " + own)) or (place + len(a.split()) == n_words and b.startswith(own + " ")):
                b = own
        item.append(a)
        text.append(b)
    return item, text
