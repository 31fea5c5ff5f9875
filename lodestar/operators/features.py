"""Feature engineering for keyed child tables and applicant rows.

Data-dependent schemas follow a fit/apply split: *fit* runs one bounded
aggregate and returns a small state (medians, bounds, vocabularies, rare
levels); *apply* is a lazy projection that embeds that state as literals.
Child tables are aggregated per key before any join, so each join sees one
row per key.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.values import finite_or_null, is_finite, seeded_uniform
from lodestar.operators.profile import numeric_columns
from lodestar.operators.relational import smallest_n
from lodestar.operators.stats import exact_quantiles

MAX_LEVELS = 1000  # largest vocabulary a one-hot or share block will lay out as columns


def id_like(name: str) -> bool:
    return name.lower().startswith("sk_id")


# -- child-table aggregates ---------------------------------------------------

def agg_numeric(df: DataFrame, key: str, prefix: str, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, max, min and sum of every non-id numeric column per key.

    Columns are named ``prefix_column_stat``. All statistics skip NULLs; the
    mean, max, min and sum are NULL when a key has no value.
    """
    cols = cols or [c for c in numeric_columns(df) if c != key and not id_like(c)]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{prefix}_{c}_count"), F.avg(x).alias(f"{prefix}_{c}_mean"),
                 F.max(x).alias(f"{prefix}_{c}_max"), F.min(x).alias(f"{prefix}_{c}_min"),
                 F.sum(x).alias(f"{prefix}_{c}_sum")]
    return df.groupBy(key).agg(*aggs)


def category_shares_long(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, column and non-NULL value: rows with it and their share of the key's rows.

    The stacked rows are counted in one ``groupBy`` (NULL values included, so
    the per-key total is the sum over a key's groups); a window over the
    already-aggregated counts gives the share.
    """
    stacked = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = stacked.groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(key, "column_name"))
    return (counts.select(key, "column_name", "value", "count", (F.col("count") / total).alias("count_norm"))
            .where(F.col("value").isNotNull()))


def fit_vocabulary(train: DataFrame, cols: list[str], max_levels: int = MAX_LEVELS) -> dict:
    """Distinct non-NULL levels of each column, sorted; refuses vocabularies over ``max_levels``."""
    stacked = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])))
    levels = stacked.where(F.col("v").isNotNull()).distinct()
    n = levels.count()
    if n > max_levels * max(1, len(cols)):
        raise ValueError(f"vocabulary of {n} levels exceeds the limit; raise max_levels deliberately")
    vocab = defaultdict(list)
    for r in levels.collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(vocab.get(c, [])) for c in cols}


def agg_categorical(df: DataFrame, key: str, prefix: str, vocab: dict) -> DataFrame:
    """Wide per-key count and share of every fitted level, in one ``groupBy``."""
    aggs = []
    for c, levels in vocab.items():
        for v in levels:
            hit = F.col(c).cast("string") == F.lit(v)
            safe = "".join(ch if ch.isalnum() else "_" for ch in v)
            aggs += [F.count_if(hit).alias(f"{prefix}_{c}_{safe}_count"),
                     (F.count_if(hit) / F.count(F.lit(1))).alias(f"{prefix}_{c}_{safe}_count_norm")]
    return df.groupBy(key).agg(*aggs)


def duplicate_column_groups(df: DataFrame, key: str, cols: list[str] | None = None) -> list[str]:
    """Names of columns equal on every row to an earlier column (NULL equals NULL).

    One pass fingerprints each column with an order-free hash sum; only columns
    sharing a fingerprint are then confirmed with a null-safe comparison pass.
    """
    cols = cols or [c for c in df.columns if c != key]
    fp = df.agg(*[F.sum(F.xxhash64(F.col(key), F.col(c).cast("double")).cast("decimal(38,0)"))
                  .alias(f"h{i}") for i, c in enumerate(cols)]).first()
    groups = defaultdict(list)
    for i, c in enumerate(cols):
        groups[fp[f"h{i}"]].append(c)
    pairs = [(g[0], c) for g in groups.values() if len(g) > 1 for c in g[1:]]
    if not pairs:
        return []
    checks = df.agg(*[F.bool_and(F.col(a).cast("double").eqNullSafe(F.col(b).cast("double")))
                      .alias(f"p{i}") for i, (a, b) in enumerate(pairs)]).first()
    return [b for i, (a, b) in enumerate(pairs) if checks[f"p{i}"]]


def drop_duplicate_columns(df: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """Drop every column equal on all rows to an earlier one; the others keep their order."""
    dup = set(duplicate_column_groups(df, key, cols))
    return df.select(*[c for c in df.columns if c not in dup])


# -- fitted state -------------------------------------------------------------

def fit_medians(train: DataFrame, cols: list[str] | dict) -> dict:
    """Exact median of the finite values of each column (or expression, given as a dict)."""
    exprs = cols if isinstance(cols, dict) else {c: F.col(c) for c in cols}
    found = exact_quantiles(train, {n: finite_or_null(e) for n, e in exprs.items()}, [0.5]).collect()
    return dict.fromkeys(exprs) | {r["column_name"]: r["quantiles"][0] for r in found}


def fit_min_max(train: DataFrame, cols: list[str]) -> dict:
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def fit_rare_levels(train: DataFrame, col: str, n: int = 3) -> list[str]:
    """The n least frequent non-NULL levels; ties go to the greater level text."""
    counts = train.where(F.col(col).isNotNull()).groupBy(col).count()
    rows = counts.orderBy(F.asc("count"), F.desc(col)).limit(n).collect()
    return [r[col] for r in rows]


# -- apply --------------------------------------------------------------------

def impute(c: str | Column, value) -> Column:
    """A NULL or non-finite value takes ``value``."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(x), x.cast("double")).otherwise(F.lit(value).cast("double"))


def missing_indicator(c: str) -> Column:
    return F.col(c).isNull().cast("int")


def min_max_scale(c: str, bounds: tuple) -> Column:
    """``(x - min) / (max - min)`` with fitted bounds; unclipped; NULL when max = min."""
    lo, hi = bounds
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)


def merge_rare(c: str, rare: list[str], other: str = "Others") -> Column:
    x = F.col(c)
    return F.when(x.isNull() | x.isin(rare), F.lit(other)).otherwise(x)


def _stacked(df: DataFrame, cols: list[str], *keep: str) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])))


def one_hot_long(df: DataFrame, key: str, train: DataFrame, cols: list[str]) -> DataFrame:
    """Long 0/1 indicators: one row per key, column and non-NULL level of the ``train`` rows.

    The levels stay a table, so a column may have any number of them.
    """
    levels = _stacked(train, cols).where("level is not null").distinct()
    held = _stacked(df, cols, key).withColumnRenamed("level", "held")
    return held.join(levels, "column_name").select(
        key, "column_name", "level", F.coalesce((F.col("held") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def one_hot_wide(df: DataFrame, vocab: dict) -> list[Column]:
    """0/1 indicator columns ``col_level`` for the fitted levels; NULL or unseen gives zeros."""
    out = []
    for c, levels in vocab.items():
        for v in levels:
            safe = "".join(ch if ch.isalnum() else "_" for ch in v)
            out.append(F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0))
                       .alias(f"{c}_{safe}"))
    return out


def pairwise_products(cols: list[str]) -> list[Column]:
    """Every degree-two product ``a * b`` with a at or before b, squares included."""
    return [(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"{a}_x_{b}")
            for i, a in enumerate(cols) for b in cols[i:]]


def class_shares(df: DataFrame, label: str) -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(label, "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def split_column(key: str, test: float = 0.3, seed: int = 42) -> Column:
    """'test' for a reproducible ``test`` share of keys, else 'train'."""
    return F.when(seeded_uniform(key, seed) < F.lit(test), "test").otherwise("train")


def balanced_sample(train: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """All positive rows and exactly as many negatives, chosen by a seeded hash of the key."""
    pos = train.where(F.col(label) == 1)
    neg = train.where(F.col(label) == 0).withColumn("_u", seeded_uniform(key, seed))
    n_pos = pos.count()
    chosen = smallest_n(neg, n_pos, "_u", key).drop("_u")
    return pos.unionByName(chosen)
