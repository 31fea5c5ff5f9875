"""Small statistical building blocks shared by several operators."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.relational import running_totals


def pearson_pairs(df: DataFrame, cols: list[str], diagonal: bool = True,
                  names: tuple[str, str] = ("col_a", "col_b"), value: str = "r") -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, each over rows where both are present.

    Each row emits one (a, b, x, y) entry per unordered pair in a map-side
    ``inline``; one ``groupBy(a, b)`` with ``regr_sxx``/``regr_syy``/``regr_sxy``
    (which skip rows with a NULL on either side) then reduces each partition to
    at most k(k-1)/2 groups before the shuffle. r is NULL when either side has
    no spread there.
    """
    pairs = list(combinations(cols, 2))
    a_name, b_name = names
    if pairs:
        entries = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                     F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                            for a, b in pairs])
        mom = df.select(F.inline(entries)).groupBy("a", "b").agg(
            F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
        r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
        both = mom.select(F.inline(F.array(
            F.struct(F.col("a").alias(a_name), F.col("b").alias(b_name), r.alias(value)),
            F.struct(F.col("b").alias(a_name), F.col("a").alias(b_name), r.alias(value)))))
    else:
        both = None
    if diagonal:
        one = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(f"var_{i}") for i, c in enumerate(cols)])
        diag = one.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias(a_name), F.lit(c).alias(b_name),
                     F.when(F.col(f"var_{i}") > 0, F.lit(1.0)).alias(value)) for i, c in enumerate(cols)])))
        both = diag if both is None else both.unionByName(diag)
    return both


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]) -> DataFrame:
    """Exact quantiles of several numeric columns: ``column_name, quantiles``, one row for each with a value.

    Interpolates linearly at position p * (count - 1). Equal values are counted
    first; running totals of the counts over value ranges then tell which value
    stands at each position, so no task gathers a whole column.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), x.cast("double").alias("x")) for name, x in columns.items()])))
    counts = stacked.where("x is not null").groupBy("column_name", "x").agg(F.count("*").alias("rows"))
    ranked = running_totals(counts, [F.col("x")], ["rows"], ["column_name"], suffix="_to")
    last = ranked.groupBy("column_name").agg((F.max("rows_to") - 1).alias("last"))  # one row per column
    at = lambda place: F.max(F.when((place < F.col("rows_to")) & (place >= F.col("rows_to") - F.col("rows")), F.col("x")))
    places = [F.col("last") * F.lit(float(p)) for p in probs]
    found = (ranked.join(F.broadcast(last), "column_name").groupBy("column_name", "last")
             .agg(*[at(F.floor(p)).alias(f"low{i}") for i, p in enumerate(places)],
                  *[at(F.ceil(p)).alias(f"high{i}") for i, p in enumerate(places)]))
    between = [F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(
        F.col(f"low{i}") * (F.ceil(p) - p) + F.col(f"high{i}") * (p - F.floor(p))) for i, p in enumerate(places)]
    return found.select("column_name", F.array(*between).alias("quantiles"))


def describe_columns(df: DataFrame, cols: list[str], label: str = "column_name") -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column, one row per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    moments = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])))
    quartiles = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.5, 0.75])
    q = F.col("quantiles")
    return moments.join(quartiles, "column_name", "left").select(
        F.col("column_name").alias(label), "count", "mean", "std", "min",
        q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max")
