"""Oversampling of a rare class with new rows between neighbouring ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.values import seeded_uniform
from lodestar.operators.nearest import nearest_rows
from lodestar.operators.relational import dense_index

def balance_classes(rows: DataFrame, label: str, key: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Add rows to the rarer class of ``label`` until both classes are equally large.

    A new row lies at a random point between a row of the rare class and one of
    its ``k`` nearest neighbours there, by their scaled numbers, and has the
    neighbours' most frequent categories. New rows have ``synthetic`` true and no
    ``key``; a number that one of the two rows lacks comes from the other, and
    counts as the middle of its range for the distance. Rows without a label are
    left out; with fewer than two rare rows nothing can be added.
    """
    known = rows.where(F.col(label).isNotNull())
    classes = sorted((r["count"], r[label]) for r in known.groupBy(label).count().collect())
    out = known.withColumn("synthetic", F.lit(False))
    if len(classes) != 2 or classes[0][0] < 2:
        return out
    (few, rare), (many, _) = classes
    texts = [c for c, t in rows.dtypes if t == "string" and c != key]
    numbers = [c for c, t in rows.dtypes if t != "string" and c not in (key, label)]
    rare_rows = known.where(F.col(label) == rare)
    ends = rare_rows.agg(*[f(c).alias(f"{n}_{c}") for c in numbers for n, f in (("min", F.min), ("max", F.max))]).first()
    scaled = [F.coalesce((F.col(c) - ends[f"min_{c}"]) / (ends[f"max_{c}"] - ends[f"min_{c}"]), F.lit(0.5))
              for c in numbers if ends[f"min_{c}"] is not None and ends[f"max_{c}"] > ends[f"min_{c}"]]
    placed = dense_index(rare_rows, [F.col(key)], "_place").checkpoint()
    at = placed.select("_place", *[c.alias(f"_{i}") for i, c in enumerate(scaled or [F.lit(0.5)])])
    near = nearest_rows(at, at, "_place", at.columns[1:], k, apart=True)

    values = F.struct(*numbers) if numbers else F.struct(F.lit(0).alias("_none"))
    others = placed.select(F.col("_place").alias("near"), values.alias("_v"), *texts)
    around = (near.join(others, "near").groupBy("_place")
              .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("_v").alias("v")))).alias("_near"),
                   *[F.mode(c, True).alias(c) for c in texts])
              .join(placed.select("_place", values.alias("_own")), "_place"))
    missing = many - few
    copies = F.lit(missing // few) + (F.col("_place") < missing % few).cast("int")
    drawn = around.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    name = F.concat_ws(":", "_place", "_copy")
    drawn = (drawn.withColumn("_at", seeded_uniform(name, seed))
             .withColumn("_other", F.get("_near", F.floor(seeded_uniform(name, seed + 1) * F.size("_near")).cast("int"))["v"]))

    def between(c: str, kind: str):
        a, b = F.col("_own")[c], F.col("_other")[c]
        point = a + F.col("_at") * (b - a)
        return F.coalesce(F.round(point) if kind in ("int", "bigint") else point, a, b).cast(kind)

    kinds = dict(rows.dtypes)
    made = {c: between(c, kinds[c]) for c in numbers} | {c: F.col(c) for c in texts}
    made |= {label: F.lit(rare).cast(kinds[label]), key: F.lit(None).cast(kinds[key]), "synthetic": F.lit(True)}
    return out.unionByName(drawn.select(*[made[c].alias(c) for c in out.columns]))
