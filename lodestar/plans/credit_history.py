"""Credit jobs on clients' histories and on the form of the applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import credit as ops
from lodestar.operators.features import fit_medians, fit_min_max, min_max_scale
from lodestar.operators.nearest import nearest_rows
from lodestar.operators.oversample import balance_classes
from lodestar.sources.sinks import job_table_path
from lodestar.sources.tables import SCHEMAS, read_table

COMPARED = ["ext_source_1", "ext_source_2", "ext_source_3", "amt_credit", "amt_annuity", "days_birth"]
CATEGORY_MARKS = ("flag_", "reg_", "live_", "hour_appr")


def arrears_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often credits of each type pass from one monthly payment status to the next."""
    months = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    steps = (read_table(spark, data_dir, "bureau_balance")
             .select("sk_id_bureau", "months_balance", F.col("status").alias("to_status"),
                     F.lag("status").over(months).alias("from_status"), F.lag("months_balance").over(months).alias("before"))
             .where("months_balance = before + 1")
             .groupBy("sk_id_bureau", "from_status", "to_status").agg(F.count("*").alias("n")))
    types = read_table(spark, data_dir, "bureau").select("sk_id_bureau", "credit_type")
    counts = (steps.join(types, "sk_id_bureau", "left").groupBy("credit_type", "from_status", "to_status")
              .agg(F.sum("n").alias("transitions")))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("credit_type", "from_status")))


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits elsewhere and instalments of every client that has either."""
    credits = read_table(spark, data_dir, "bureau").groupBy("sk_id_curr").agg(
        F.count("*").alias("loans"), F.count_if(F.col("credit_active") == "Active").alias("active_loans"),
        F.sum("amt_credit_sum_debt").alias("debt"))
    # One row per instalment first: an instalment may be paid in several parts.
    parts = read_table(spark, data_dir, "installments").distinct().groupBy(
        "sk_id_curr", "sk_id_prev", "num_instalment_number").agg(
        F.sum("amt_payment").alias("paid"), F.max("days_entry_payment").alias("last"))
    paid = parts.groupBy("sk_id_curr").agg(F.count("*").alias("instalments"), F.sum("paid").alias("paid"),
                                           F.max("last").alias("last_payment"))
    return credits.join(paid, "sk_id_curr", "full")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of labelled and unlabelled applicants; those that both have are kept."""
    apps = read_table(spark, data_dir, "applications")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                      for c, kind in apps.dtypes if kind == "string"])
    levels = apps.select(F.col("target").isNotNull().alias("labelled"), F.inline(cells)).where("level is not null")
    return (levels.groupBy("column_name", "level")
            .agg(F.bool_or("labelled").alias("in_train"), F.bool_or(~F.col("labelled")).alias("in_scoring"))
            .withColumn("kept", F.col("in_train") & F.col("in_scoring")))


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much and how long each earlier loan was in arrears, from instalments due and payments made."""
    return ops.loan_arrears(read_table(spark, data_dir, "installments"))


def _role(name: str, kind: str) -> str:
    if name in ("sk_id_curr", "target"):
        return {"sk_id_curr": "id", "target": "label"}[name]
    whole = kind not in ("string", "float", "double")
    return "categorical" if kind == "string" or whole and any(m in name.lower() for m in CATEGORY_MARKS) else "numeric"


def compact_types(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The smallest type that holds each applicant column, and its role in a model.

    The table is written with these types to ``path``.
    """
    apps = read_table(spark, data_dir, "applications")
    path = path or job_table_path(spark, "compact_types", data_dir)

    def smallest(name: str, kind: str):
        if kind == "string":
            return F.lit("string")
        c = F.col(name)
        flag = (F.count(c) == F.count("*")) & (F.min(c) == 0) & (F.max(c) == 1) & F.bool_and(c.isin(0, 1))
        wide = F.lit("float") if kind in ("float", "double") else F.when(
            (F.min(c) < -2 ** 31) | (F.max(c) >= 2 ** 31), "bigint").otherwise("int")
        return F.when(flag, "boolean").otherwise(wide)

    found = apps.agg(*[smallest(c, kind).alias(c) for c, kind in apps.dtypes]).first()
    apps.select(*[F.col(c).cast(found[c]) for c in apps.columns]).write.mode("overwrite").parquet(path)
    return spark.createDataFrame([(c, found[c], _role(c, kind)) for c, kind in apps.dtypes],
                                 "column_name string, new_type string, role string")


def drop_by_name(spark: SparkSession, data_dir: str, fragments: tuple[str, ...] = ("_avg", "_mode")) -> DataFrame:
    """Applicants without the number columns whose names hold a fragment."""
    apps = read_table(spark, data_dir, "applications")
    return apps.drop(*[c for c, kind in apps.dtypes
                       if kind != "string" and any(f.lower() in c.lower() for f in fragments)])


def smote_nc(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled applicants with as many defaults as repaid credits, new ones lying between neighbours."""
    return balance_classes(read_table(spark, data_dir, "applications"), "target", "sk_id_curr", seed)


def comparable_applicants(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` past applicants most like each new one, and whether they had difficulties to pay.

    New applicants have no target. Six columns are compared, scaled by the past
    applicants' bounds; missing values count as their median.
    """
    apps = read_table(spark, data_dir, "applications")
    number = lambda c: F.col(c).cast("double")
    apps = apps.select("sk_id_curr", "target", *[
        F.when(~F.isnan(number(c)) & (F.abs(number(c)) != float("inf")), number(c)).alias(c) for c in COMPARED])
    past = apps.where("target is not null")
    medians = fit_medians(past, COMPARED)
    filled = apps.select("sk_id_curr", "target", *[F.coalesce(c, F.lit(medians[c]), F.lit(0.0)).alias(c) for c in COMPARED])
    past = filled.where("target is not null")
    bounds = fit_min_max(past, COMPARED)
    scaled = [F.coalesce(min_max_scale(c, bounds[c]), F.lit(0.0)).alias(c) for c in COMPARED]
    near = nearest_rows(filled.where("target is null").select("sk_id_curr", *scaled), past.select("sk_id_curr", *scaled),
                        "sk_id_curr", COMPARED, k)
    known = past.select(F.col("sk_id_curr").alias("near"), "target")
    return near.join(known, "near").select("sk_id_curr", "rank", F.col("near").alias("similar_id"), "target", "distance")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

ARREARS_TRANSITIONS_SQL = """
WITH t AS (
  SELECT credit_type, a.status AS from_status, b.status AS to_status, count(*) AS transitions
  FROM bureau_balance a
  JOIN bureau_balance b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1
  LEFT JOIN bureau c ON c.sk_id_bureau = a.sk_id_bureau
  GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY credit_type, from_status) AS share FROM t
"""

CLIENT_HISTORY_SQL = """
WITH b AS (
  SELECT sk_id_curr, count(*) AS loans, count(*) FILTER (WHERE credit_active = 'Active') AS active_loans,
         sum(amt_credit_sum_debt) AS debt
  FROM bureau GROUP BY sk_id_curr),
i AS (
  SELECT sk_id_curr, count(DISTINCT (sk_id_prev, num_instalment_number)) AS instalments, sum(amt_payment) AS paid,
         max(days_entry_payment) AS last_payment
  FROM (SELECT DISTINCT * FROM installments) GROUP BY sk_id_curr)
SELECT * FROM b FULL JOIN i USING (sk_id_curr)
"""

_TEXT_COLUMNS = ", ".join(c.split()[0] for c in SCHEMAS["applications"].split(", ") if c.endswith(" string"))

ALIGN_COLUMNS_SQL = f"""
WITH l AS (UNPIVOT (SELECT target IS NOT NULL AS labelled, {_TEXT_COLUMNS} FROM applications)
           ON {_TEXT_COLUMNS} INTO NAME column_name VALUE level)
SELECT column_name, level, bool_or(labelled) AS in_train, bool_or(NOT labelled) AS in_scoring,
       bool_or(labelled) AND bool_or(NOT labelled) AS kept
FROM l GROUP BY ALL
"""

DROP_BY_NAME_SQL = "SELECT * EXCLUDE (apartments_avg, apartments_mode) FROM applications"

# Looks at every single day of every loan.
LOAN_ARREARS_SQL = """
WITH i AS (SELECT DISTINCT * FROM installments),
e AS (
  SELECT sk_id_curr, sk_id_prev, CAST(floor(min(days_instalment)) AS BIGINT) AS day,
         CAST(max(amt_instalment) AS DECIMAL(20, 6)) AS change, true AS due
  FROM i GROUP BY sk_id_curr, sk_id_prev, num_instalment_number
  UNION ALL
  SELECT sk_id_curr, sk_id_prev, CAST(floor(days_entry_payment) AS BIGINT), -CAST(amt_payment AS DECIMAL(20, 6)), false
  FROM i WHERE days_entry_payment IS NOT NULL AND amt_payment IS NOT NULL),
loans AS (
  SELECT sk_id_curr, sk_id_prev, min(day) AS first_day, min(day) FILTER (due) AS first_due
  FROM e GROUP BY ALL HAVING min(day) FILTER (due) < 0),
days AS (SELECT *, unnest(generate_series(first_day, -1)) AS day FROM loans),
sums AS (SELECT sk_id_curr, sk_id_prev, day, sum(change) AS change FROM e GROUP BY ALL),
owed AS (
  SELECT d.*, sum(coalesce(s.change, 0)) OVER (PARTITION BY d.sk_id_curr, d.sk_id_prev ORDER BY d.day) AS owed
  FROM days d LEFT JOIN sums s USING (sk_id_curr, sk_id_prev, day)),
a AS (
  SELECT *, CAST(CASE WHEN owed >= 0.01 THEN owed ELSE 0 END AS DOUBLE) AS arrears,
         day - row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev, owed >= 0.01 ORDER BY day) AS run
  FROM owed WHERE day >= first_due),
runs AS (
  SELECT sk_id_curr, sk_id_prev, run, arrears > 0 AS late, max(arrears) AS most, count(*) AS n,
         max(CASE WHEN day = -1 THEN arrears END) AS last
  FROM a GROUP BY ALL)
SELECT sk_id_curr, sk_id_prev, max(most) AS max_arrears, CAST(coalesce(sum(n) FILTER (late), 0) AS BIGINT) AS days_in_arrears,
       coalesce(max(n) FILTER (late), 0) AS longest_arrears, max(last) AS open_arrears
FROM runs GROUP BY ALL
"""
