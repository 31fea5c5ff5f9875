"""Near-duplicate detection with SetSketch registers.

1. Every text becomes a set of word shingles and a sketch: each register keeps
   the smallest of exponentially distributed hash values, truncated to an
   exponentially spaced scale. Sketches of two sets merge by the register-wise
   maximum, and equal registers are about as likely as the sets are similar.
2. Texts with equal sets form a class. Classes that share a whole band of
   register values are candidates; each bucket links its members to its
   smallest one, never to each other, so a bucket costs as much as it has members.
3. Within the connected candidates, the likelihood of all registers together
   estimates each similarity. Pairs that may reach the threshold are confirmed
   on the full sets. A search from class to class looks only at classes not yet
   reached, so dense groups take few comparisons while no link is lost.

With 40 bands of six registers, a pair at a similarity of 0.8 misses all bands
with a probability of 4e-6.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, map_texts, saved

BANDS, ROWS = 40, 6
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 2  # scale, rate and largest value of the registers
_RNG = np.random.default_rng(20)
FACTORS = _RNG.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _RNG.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
BAND_FACTORS = _RNG.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
MARKS = 2**24  # bits that tell which texts may be candidates


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words it is empty.
    """
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split())], np.uint64)
    if len(hashes) == 0:
        return hashes
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:k + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set."""
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 1024):
        np.minimum(least, (folded[None, start:start + 1024] * FACTORS + OFFSETS).min(1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarities of one set to others, from their registers and sizes.

    A register is larger in the first set with probability p(u - vJ), in the
    other one with p(v - uJ), where u and v are the sets' shares of their added sizes.
    """
    above, below = (one > others).sum(1)[:, None], (one < others).sum(1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 51)[None, :] * np.minimum(u / v, v / u)

    def p(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1 - 1e-9)

    first, second = p(u - v * grid), p(v - u * grid)
    equal = len(one) - above - below
    score = above * np.log(first) + below * np.log(second) + equal * np.log(np.clip(1 - first - second, 1e-9, 1))
    return np.take_along_axis(grid, score.argmax(1)[:, None], 1)[:, 0]


def linked_labels(labels: np.ndarray, registers: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Join the labels of sets that are linked, directly or through others; the smallest label stays.

    A link means 100 * intersection >= percent * union.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    by_label = pd.Series(np.arange(n)).groupby(labels).indices
    waiting, out = np.ones(n, bool), labels.copy()
    margin = 5 * np.sqrt(percent / 100 * (1 - percent / 100) / registers.shape[1]) + 0.02
    for label in sorted(by_label):
        queue = [i for i in by_label[label] if waiting[i]]
        waiting[queue] = False
        while queue:
            i = queue.pop()
            out[i] = label
            size = sizes[i]
            near = np.flatnonzero(waiting & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
            if len(near):
                near = near[likely_similarity(registers[i], size, registers[near], sizes[near]) >= percent / 100 - margin]
            if not len(near):
                continue
            if 4 * len(near) < n:
                both = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near])
            else:
                at = np.minimum(np.searchsorted(sets[i], flat), size - 1)
                both = np.bincount(owner[sets[i][at] == flat], minlength=n)[near]
            for j in near[100 * both >= percent * (size + sizes[near] - both)]:
                if waiting[j]:
                    reached = [k for k in by_label[labels[j]] if waiting[k]]
                    waiting[reached] = False
                    queue += reached
    return out


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges ``(a, b)``: every node beside the smallest one it reaches.

    Alternates linking each node's larger and smaller neighbours to the smallest
    one until only stars remain. Nodes without an edge to another are left out.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    edge = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    several = lambda pairs, *edges: pairs.select(F.inline(F.array(*edges)))
    # Each half step is saved, as its result is used twice.
    now = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                "edges")
    before = None
    while True:
        large = saved(stars(several(now, edge("a", "b"), edge("b", "a"))).where("b > a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "larger-neighbours")
        now = saved(several(stars(large), edge("b", "m"), edge("a", "m")).where("a != b").distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _link(members: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Join labels within each group of ``by``: ``doc_id, label, joined``."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        joined = linked_labels(rows["label"].to_numpy(), np.stack([np.frombuffer(r, np.uint16) for r in rows["registers"]]),
                               [np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"], "joined": joined})

    rows = members.select(*by, "doc_id", "label", "registers", "shingles")
    return rows.groupBy(*by).applyInPandas(run, "doc_id bigint, label bigint, joined bigint")


def _marks(candidates: DataFrame):
    """A bit for each remainder of the candidates' ids, to leave out most other texts before a shuffle.

    It has the same size for any number of candidates; if nearly all bits are
    set, more texts are shuffled, and the join that follows sorts them out.
    """
    place = f"pmod(node, {MARKS})"
    found = (candidates.selectExpr(f"shiftright({place}, 6) as at", f"shiftleft(1L, cast({place} % 64 as int)) as bit")
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return candidates.sparkSession.sparkContext.broadcast(marks)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, block: int = 2_000_000) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, n_shingles, component_id``.

    Texts are linked when their sets of ``words``-word shingles overlap by at
    least ``percent`` of their union; ``component_id`` is the smallest id that a
    text reaches over links, its own if it has none. Texts without words are
    linked with nothing. Repeated rows give repeated results. Rows without an
    id get a null component.

    ``block``: connected candidates with more shingles than this in all are
    compared block by block instead of in one task.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))

    def summarise(ids, rows):
        out = {k: [] for k in ("doc_id", "n_shingles", "set_key", "bands")}
        out["doc_id"] = ids
        for text in rows:
            hashes = shingles(text, words)
            registers = sketch(hashes) if len(hashes) else None
            out["n_shingles"].append(len(hashes))
            out["set_key"].append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            out["bands"].append(None if registers is None else
                                ((registers.reshape(BANDS, ROWS).astype(np.uint64) + MIX) * BAND_FACTORS).sum(1)
                                .view(np.int64))
        return out

    sets = saved(map_texts(texts, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>",
                           summarise), "sketches")
    classes = saved(sets.where("set_key is not null and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("first_id")), "set-classes")
    firsts = (sets.where("doc_id is not null").join(classes, (sets["doc_id"] == classes["first_id"])
                                                    & (sets["set_key"] == classes["set_key"]))
              .select("doc_id", "bands").dropDuplicates(["doc_id"]))

    # Candidates: every member of a bucket beside the bucket's smallest member.
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other"))
            .where("hub != other").select("band", "hub"))
    candidates = components(banded.join(hubs, "band").where("doc_id != hub")
                            .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    candidates = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())

    candidates = saved(candidates, "candidate-groups")
    marks = _marks(candidates)

    def full_sets(ids, rows):
        held = [(i, shingles(t, words)) for i, t in zip(ids, rows, strict=True)
                if i is not None and marks.value[i % MARKS >> 6] >> np.uint64(i & 63) & np.uint64(1)]
        held = [(i, s) for i, s in held if len(s)]
        return {"doc_id": [i for i, _ in held], "registers": [sketch(s).tobytes() for _, s in held],
                "shingles": [s.tobytes() for _, s in held]}

    members = (map_texts(texts, "doc_id bigint, registers binary, shingles binary", full_sets)
               .join(candidates, F.col("doc_id") == F.col("node")).dropDuplicates(["doc_id"]))
    sizes = (candidates.join(sets.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id"))
             .groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).alias("blocks")))
    members = (members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
               .withColumn("label", F.col("doc_id")))
    members = saved(members, "candidates")
    joined = saved(_link(members, ["component", "block"], percent), "links")
    if members.where("blocks > 1").limit(1).count():
        joined = _link_blocks(members.where("blocks > 1"), joined, percent)

    tops = joined.where("doc_id != joined").select(F.col("doc_id").alias("first_id"), F.col("joined").alias("top"))
    labels = classes.join(tops, "first_id", "left").select("set_key", F.coalesce("top", "first_id").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Carry joined labels over to all texts, through whatever they reach."""
    tops = components(links.select(F.col("label").alias("a"), F.col("joined").alias("b")))
    return saved(labels.join(tops, labels["label"] == tops["node"], "left")
                 .select("doc_id", F.coalesce("component", "label").alias("label")), "labels")


def _link_blocks(members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Find the links between the blocks of candidates that are too many for one task.

    First some texts of each block join what is dense. Then every text outside
    a group's largest label meets every block, tile by tile; texts that are
    joined already are not compared again.
    """
    texts = members.drop("label")
    labels = joined.select("doc_id", F.col("joined").alias("label"))
    envoys = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), 4 * F.col("blocks")) == 0)
    labels = _relabelled(labels, _link(envoys.join(labels, "doc_id"), ["component"], percent))

    now = texts.join(labels, "doc_id")
    largest = (now.groupBy("component", "label").count().groupBy("component")
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest")))
    rest = (now.join(largest, "component").where("label != largest")
            .withColumn("tile", F.pmod(F.xxhash64("doc_id", F.lit(2)), 4 * F.col("blocks"))))
    met = now.join(rest.select("component", "tile").distinct(), "component").unionByName(
        rest.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("largest"))
    labels = _relabelled(labels, _link(met.dropDuplicates(["doc_id", "block", "tile"]),
                                       ["component", "block", "tile"], percent))
    return labels.withColumn("joined", F.col("label"))
