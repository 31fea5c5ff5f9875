"""Items that share most of their users: an exact top-k join of sets by Jaccard similarity.

Users with few items are counted pair by pair, so the work grows with the data.
Users with very many items would pair everything with everything. What they
alone have in common depends only on which of them use an item and on how many
users it has, so items that agree in both form a class, and classes are compared
in blocks. No user or item is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.relational import dense_index


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar ``b`` for each ``a``; equals go by the smaller ``b``."""
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_items(uses: DataFrame, user: str, item: str, k: int = 10, busy: int = 1000, block: int = 2000) -> DataFrame:
    """For every item the ``k`` others that share most of its users: ``item, rank, similar, similarity``.

    Similarity is the number of users of both over that of users of either.
    Repeated rows count once; rows without a user or an item are left out.
    Equally similar items go by their names in ascending order.

    ``busy``: users with more items than this are compared by classes of items,
    ``block`` classes at a time.
    """
    uses = uses.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    sizes = uses.groupBy("item").agg(F.count("*").alias("size"))
    numbers = dense_index(sizes, [F.col("item")], "no").checkpoint()
    rows = uses.join(numbers, "item").select("user", "no", "size")
    many = uses.groupBy("user").agg(F.count("*").alias("n")).where(F.col("n") > busy).select("user")
    many = dense_index(many, [F.col("user")], "user_no").checkpoint()
    few = rows.join(many, "user", "left_anti") if many.limit(1).count() else rows

    # Pairs are counted where the rarer of both items is, so that no task gets all users of a favourite.
    # Each item is sent the rest of a user's list, which takes much less room than single pairs.
    packed = F.shiftleft("size", 32).bitwiseOR(F.col("no").cast("bigint"))  # one number takes a quarter of a struct's room
    lists = few.groupBy("user").agg(F.sort_array(F.collect_list(packed)).alias("items"))  # ``busy`` items at most
    halves = lambda c, name: [F.shiftright(c, 32).alias(f"size_{name}"), F.col(c).bitwiseAND(F.lit(2**31 - 1).cast("bigint")).cast("int").alias(name)]
    pairs = (lists.select("items", F.posexplode("items").alias("at", "own"))
             .select(*halves("own", "a"), F.slice("items", F.col("at") + 2, F.size("items")).alias("others"))
             .where(F.size("others") > 0).repartition("a")
             .select("a", "size_a", F.explode("others").alias("other"))
             .groupBy("a", "size_a", "other").agg(F.count("*").alias("shared"))
             .select("a", "size_a", *halves("other", "b"), "shared"))
    if few is not rows:
        heavy = (rows.join(many, "user").groupBy("no")
                 .agg(F.sort_array(F.collect_list("user_no")).alias("users")).checkpoint())
        held = lambda name: heavy.select(F.col("no").alias(name), F.col("users").alias(f"users_{name}"))
        both = F.size(F.array_intersect("users_a", "users_b"))
        pairs = (pairs.join(held("a"), "a", "left").join(held("b"), "b", "left")
                 .withColumn("shared", F.col("shared") + F.greatest(F.coalesce(both, F.lit(0)), F.lit(0))))
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    found = _best(pairs.select(F.inline(directions), "similarity"), k).drop("rank")
    if few is not rows:
        # A pair may be in both lists; the second one counts only the busy users that it shares.
        found = _best(found.unionByName(_by_classes(heavy.join(numbers, "no"), k, block))
                      .groupBy("a", "b").agg(F.max("similarity").alias("similarity")), k).drop("rank")
    name = lambda number, text: numbers.select(F.col("no").alias(number), F.col("item").alias(text))
    return (_best(found, k).join(name("a", "item"), "a").join(name("b", "similar"), "b")
            .select("item", F.col("rank").cast("int").alias("rank"), "similar", "similarity"))


def _by_classes(heavy: DataFrame, k: int, block: int) -> DataFrame:
    """The ``k`` items that are most similar by busy users alone: ``a, b, similarity``.

    ``heavy`` has ``no``, ``size`` and the busy ``users`` of each item. Of a
    class, its first ``k + 1`` items are enough, since its others come after them.
    """
    ranked = heavy.withColumn("_at", F.row_number().over(Window.partitionBy("users", "size").orderBy("no")))
    classes = (ranked.where(F.col("_at") <= k + 1).groupBy("users", "size")
               .agg(F.sort_array(F.collect_list("no")).alias("firsts")).checkpoint())
    blocks = max(1, math.ceil(classes.count() / block))
    own = F.pmod(F.xxhash64("users", "size"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = classes.select("*", F.lit(True).alias("asked"), own.alias("i"), every.alias("j"))
    others = classes.select("*", F.lit(False).alias("asked"), own.alias("j"), every.alias("i"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, others = rows[rows["asked"]], rows[~rows["asked"]]
        columns = {u: n for n, u in enumerate(dict.fromkeys(u for users in asked["users"] for u in users))}
        shared = np.zeros((len(asked), len(others)), np.float32)
        for start in range(0, len(columns), 4096):
            left, right = (np.zeros((len(side), min(4096, len(columns) - start)), np.float32) for side in (asked, others))
            for table, side in ((left, asked), (right, others)):
                for n, users in enumerate(side["users"]):
                    at = [c - start for c in map(columns.get, users) if c is not None and start <= c < start + 4096]
                    table[n, at] = 1
            shared += left @ right.T
        total = asked["size"].to_numpy()[:, None] + others["size"].to_numpy() - shared.astype(np.int64)
        out, firsts, ids = [], others["firsts"].tolist(), asked["firsts"].tolist()
        heads = np.array([f[0] for f in firsts])
        for n, similarity in enumerate(shared.astype(float) / total):
            for m in np.lexsort((heads, -similarity))[:k + 1].tolist():
                if similarity[m] > 0:
                    out += [(ids[n][0], b, similarity[m]) for b in firsts[m]]
        return pd.DataFrame(out, columns=["first", "b", "similarity"])

    near = (asked.unionByName(others).groupBy("i", "j").applyInPandas(compare, "first int, b int, similarity double")
            .withColumnRenamed("first", "a"))
    near = _best(near, k + 1).groupBy("a").agg(F.collect_list(F.struct("b", "similarity")).alias("near"))
    members = (heavy.join(classes, ["users", "size"])
               .select(F.col("no").alias("own"), F.col("firsts")[0].alias("a")))
    return (members.join(near, "a").select(F.col("own").alias("a"), F.inline("near")).where("a != b"))
