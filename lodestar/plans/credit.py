"""Consumer-credit jobs: child-table aggregates, cleaning, encodings, profiling, metrics.

Training rows are applicants with a known target; every fitted statistic
(medians, bounds, vocabularies, rare levels) comes from them and is applied to
all applicants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.values import map_values
from lodestar.operators import classify as clf
from lodestar.operators import credit as cr
from lodestar.operators import features as fe
from lodestar.operators import profile as pr
from lodestar.sources.sinks import job_table_path, write_keyed
from lodestar.sources.tables import SCHEMAS, read_table

KEY = cr.KEY


def _apps(spark, d):
    return read_table(spark, d, "applications")


def _bureau(spark, d):
    return read_table(spark, d, "bureau")


def _columns(table: str, types=None) -> list[str]:
    out = []
    for part in SCHEMAS[table].split(", "):
        name, typ = part.split(" ", 1)
        if types is None or typ in types:
            out.append(name)
    return out


NUMERIC = {"int", "bigint", "double"}
BUREAU_NUMERIC = [c for c in _columns("bureau", NUMERIC) if not c.startswith("sk_id")]
APPS_NUMERIC = [c for c in _columns("applications", NUMERIC) if c != KEY]
BUREAU_TEXT = ["credit_active", "credit_currency", "credit_type"]


# -- child-table features -----------------------------------------------------

def late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.late_payment(read_table(spark, data_dir, "installments"))


def debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.debt_ratio(_bureau(spark, data_dir))


def credit_utilization(spark: SparkSession, data_dir: str, months: int = 2) -> DataFrame:
    return cr.credit_utilization(_bureau(spark, data_dir), read_table(spark, data_dir, "bureau_balance"),
                                 months)


def bureau_numeric_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.agg_numeric(_bureau(spark, data_dir), KEY, "bureau", BUREAU_NUMERIC)


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.category_shares_long(_bureau(spark, data_dir), KEY, BUREAU_TEXT)


def balance_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.balance_two_level(_bureau(spark, data_dir), read_table(spark, data_dir, "bureau_balance"))


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-client bureau aggregates with every column equal to an earlier one dropped."""
    aggs = bureau_numeric_aggregates(spark, data_dir).checkpoint(eager=True)
    return fe.drop_duplicate_columns(aggs, KEY)


# -- applicant cleaning and encodings -------------------------------------------

def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.ratio_features(_apps(spark, data_dir))


def sparse_columns(spark: SparkSession, data_dir: str, min_present: float = 0.65) -> DataFrame:
    return pr.sparse_columns(_apps(spark, data_dir), min_present)


def screen_sparse_features(spark: SparkSession, data_dir: str, missing: float = 0.5,
                           min_corr: float = 0.1, keep: str = "medi") -> DataFrame:
    """Per numeric column: NULL share and Pearson r with the target over training rows, and the decision."""
    train = cr.labelled(_apps(spark, data_dir))
    cols = [c for c in APPS_NUMERIC if c != "target"]
    y = F.col("target").cast("double")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"m{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    one = train.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        sxx, syy = F.col(f"sxx{i}"), F.col(f"syy{i}")
        r = F.when((sxx > 0) & (syy > 0), F.col(f"sxy{i}") / F.sqrt(sxx * syy))
        miss = F.col(f"m{i}") / F.col("_n")
        strong = F.coalesce(F.abs(r) > F.lit(min_corr), F.lit(False))
        kept = ~((miss >= F.lit(missing)) & ~strong & ~F.lit(keep.lower() in c.lower()))
        structs.append(F.struct(F.lit(c).alias("column_name"), miss.alias("missing"), r.alias("r"),
                                kept.alias("kept")))
    return one.select(F.inline(F.array(*structs)))


IMPUTED = ["ext_source_1", "ext_source_2", "ext_source_3", "own_car_age", "amt_annuity", "amt_goods_price"]


def impute_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir)
    med = fe.fit_medians(cr.labelled(apps), IMPUTED)
    cols = []
    for c in IMPUTED:
        cols += [fe.impute(c, med[c]).alias(c), fe.missing_indicator(c).alias(f"{c}_missing")]
    return apps.select(KEY, *cols)


UNKNOWN_FILLED = ["name_type_suite", "occupation_type", "emergencystate_mode"]


def impute_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(KEY, *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c)
                                                for c in UNKNOWN_FILLED])


def merge_rare_levels(spark: SparkSession, data_dir: str, col: str = "organization_type",
                      n: int = 3) -> DataFrame:
    apps = _apps(spark, data_dir)
    rare = fe.fit_rare_levels(cr.labelled(apps), col, n)
    return apps.select(KEY, fe.merge_rare(col, rare).alias("merged"))


ONE_HOT = ["code_gender", "name_income_type", "name_education_type"]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir)
    return fe.one_hot_long(apps, KEY, cr.labelled(apps), ONE_HOT)


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    yn = {"Y": 1, "N": 0}
    return _apps(spark, data_dir).select(
        KEY, map_values("flag_own_car", yn).cast("int").alias("flag_own_car"),
        map_values("flag_own_realty", yn).cast("int").alias("flag_own_realty"),
        map_values("code_gender", {"F": 1, "M": 0}, default=0).cast("int").alias("code_gender"))


SCALED = ["amt_income_total", "amt_credit", "amt_annuity", "days_birth"]


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir)
    bounds = fe.fit_min_max(cr.labelled(apps), SCALED)
    return apps.select(KEY, *[fe.min_max_scale(c, bounds[c]).alias(c) for c in SCALED])


PRODUCT_INPUTS = ["ext_source_1", "ext_source_2", "ext_source_3", "days_birth"]


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(KEY, *fe.pairwise_products(PRODUCT_INPUTS))


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.class_shares(_apps(spark, data_dir), "target")


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train = cr.labelled(_apps(spark, data_dir)).select(KEY, "target").dropDuplicates([KEY])
    return fe.balanced_sample(train, KEY, "target", seed).select(KEY, F.col("target").alias("label"))


def train_test_split(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    return _apps(spark, data_dir).select(KEY).distinct().select(KEY, fe.split_column(KEY, test, seed).alias("part"))


# -- profiling ------------------------------------------------------------------

def missing_report(spark: SparkSession, data_dir: str, table: str = "applications") -> DataFrame:
    return pr.missing_report(read_table(spark, data_dir, table))


def nonfinite_report(spark: SparkSession, data_dir: str, table: str = "applications") -> DataFrame:
    return pr.nonfinite_report(read_table(spark, data_dir, table))


def value_counts(spark: SparkSession, data_dir: str, col: str = "organization_type") -> DataFrame:
    return pr.value_counts(_apps(spark, data_dir), col)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe(_apps(spark, data_dir), APPS_NUMERIC)


def histogram(spark: SparkSession, data_dir: str, col: str = "amt_credit", bins: int = 10) -> DataFrame:
    return pr.histogram(_apps(spark, data_dir), col, bins)


def kernel_density(spark: SparkSession, data_dir: str, col: str = "ext_source_2",
                   points: int = 100) -> DataFrame:
    return pr.kernel_density(_apps(spark, data_dir), col, points)


CORR_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3", "amt_credit", "amt_income_total",
                "days_birth", "target"]


def correlation_matrix(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return pr.correlation_matrix(_apps(spark, data_dir), cols or CORR_COLUMNS)


def crosstab(spark: SparkSession, data_dir: str, a: str = "name_income_type", b: str = "target") -> DataFrame:
    return pr.crosstab(_apps(spark, data_dir), a, b)


def cramers_v(spark: SparkSession, data_dir: str, a: str = "name_income_type", b: str = "target") -> DataFrame:
    return pr.cramers_v(_apps(spark, data_dir), a, b)


# -- metrics of a fixed risk score ------------------------------------------------

def risk_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants scored by 1 - ext_source_2 (higher means more likely to default)."""
    apps = _apps(spark, data_dir)
    return (apps.where(F.col("target").isNotNull() & F.col("ext_source_2").isNotNull())
            .select(KEY, "name_income_type", (F.lit(1.0) - F.col("ext_source_2")).alias("score"),
                    F.col("target").alias("label")))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.roc_curve(risk_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str, by: str = "name_income_type") -> DataFrame:
    return clf.roc_auc(risk_scored(spark, data_dir), by=by)


def classification_report(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    return clf.classification_report(risk_scored(spark, data_dir), cut=cut)


# -- the feature table ----------------------------------------------------------

def build_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.credit_feature_table(_apps(spark, data_dir), _bureau(spark, data_dir),
                                   read_table(spark, data_dir, "bureau_balance"),
                                   read_table(spark, data_dir, "installments"))


def credit_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the applicant feature table keyed by sk_id_curr, with a report of orphan bureau rows."""
    path = path or job_table_path(spark, "credit_feature_table", data_dir)
    write_keyed(build_credit_features(spark, data_dir), path, KEY)
    orphans = cr.orphan_bureau_rows(_bureau(spark, data_dir), _apps(spark, data_dir))
    orphans.write.mode("overwrite").parquet(path + "_orphan_bureau_rows")
    return spark.read.parquet(path).select(KEY, "target", "is_train", *cr.FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

LATE_PAYMENT_SQL = """
SELECT sk_id_curr, min(days_instalment - days_entry_payment) AS late_payment
FROM installments
WHERE days_instalment IS NOT NULL AND days_entry_payment IS NOT NULL
GROUP BY sk_id_curr
"""

DEBT_RATIO_SQL = """
SELECT sk_id_curr, max(amt_credit_sum_debt / nullif(1 + amt_credit_sum, 0)) AS debt_ratio
FROM bureau GROUP BY sk_id_curr
"""

BUREAU_NUMERIC_AGGREGATES_SQL = "SELECT sk_id_curr, " + ",\n  ".join(
    f"count({c}) AS bureau_{c}_count, avg({c}) AS bureau_{c}_mean, "
    f"CAST(max({c}) AS DOUBLE) AS bureau_{c}_max, CAST(min({c}) AS DOUBLE) AS bureau_{c}_min, "
    f"CAST(sum({c}) AS DOUBLE) AS bureau_{c}_sum" for c in BUREAU_NUMERIC) + \
    "\nFROM bureau GROUP BY sk_id_curr"

BUREAU_CATEGORY_SHARES_SQL = """
WITH s AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT sk_id_curr, '{c}' AS column_name, {c} AS value FROM bureau" for c in BUREAU_TEXT) + """),
t AS (SELECT sk_id_curr, count(*) AS n FROM bureau GROUP BY sk_id_curr)
SELECT s.sk_id_curr, column_name, value, count(*) AS count, count(*) / any_value(t.n) AS count_norm
FROM s JOIN t ON s.sk_id_curr = t.sk_id_curr
WHERE value IS NOT NULL
GROUP BY s.sk_id_curr, column_name, value
"""

_STATUSES = ["C", "0", "X", "1", "2", "3", "4", "5"]

BALANCE_TWO_LEVEL_SQL = """
WITH loan AS (
  SELECT sk_id_bureau, count(*) AS months, avg(months_balance) AS months_balance_mean, """ + \
    ", ".join(f"avg(CASE WHEN status = '{s}' THEN 1.0 ELSE 0.0 END) AS status_share_{s}" for s in _STATUSES) + """
  FROM bureau_balance GROUP BY sk_id_bureau)
SELECT b.sk_id_curr, count(*) AS loans, avg(months) AS months_mean,
       avg(months_balance_mean) AS months_balance_mean_mean, """ + \
    ", ".join(f"avg(status_share_{s}) AS status_share_{s}_mean" for s in _STATUSES) + """
FROM loan JOIN bureau b ON b.sk_id_bureau = loan.sk_id_bureau
GROUP BY b.sk_id_curr
"""

# The four applicant ratios, before and after the training-median repair, as CTEs.
_RATIOS_CTE_SQL = """
raw AS (
  SELECT sk_id_curr, target,
         amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
         amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
         amt_annuity / nullif(amt_credit, 0) AS annuity_credit_ratio,
         CAST(nullif(days_employed, 365243) AS DOUBLE) / nullif(days_birth, 0) AS employed_birth_ratio
  FROM applications),
med AS (
  SELECT median(CASE WHEN isfinite(credit_income_ratio) THEN credit_income_ratio END) AS m1,
         median(CASE WHEN isfinite(annuity_income_ratio) THEN annuity_income_ratio END) AS m2,
         median(CASE WHEN isfinite(annuity_credit_ratio) THEN annuity_credit_ratio END) AS m3,
         median(CASE WHEN isfinite(employed_birth_ratio) THEN employed_birth_ratio END) AS m4
  FROM raw WHERE target IS NOT NULL),
ratios AS (
  SELECT sk_id_curr,
    CASE WHEN isfinite(credit_income_ratio) THEN credit_income_ratio ELSE m1 END AS credit_income_ratio,
    CASE WHEN isfinite(annuity_income_ratio) THEN annuity_income_ratio ELSE m2 END AS annuity_income_ratio,
    CASE WHEN isfinite(annuity_credit_ratio) THEN annuity_credit_ratio ELSE m3 END AS annuity_credit_ratio,
    CASE WHEN isfinite(employed_birth_ratio) THEN employed_birth_ratio ELSE m4 END AS employed_birth_ratio
  FROM raw, med)
"""

RATIO_FEATURES_SQL = "WITH " + _RATIOS_CTE_SQL + "SELECT * FROM ratios"

SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) / count(*) AS present_share, "
    f"count({c}) / count(*) >= 0.65 AS kept FROM applications" for c in _columns("applications"))

SCREEN_SPARSE_FEATURES_SQL = "WITH train AS (SELECT * FROM applications WHERE target IS NOT NULL),\n" + \
    "stats AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing, "
        f"CASE WHEN regr_sxx(target, {c}) > 0 AND regr_syy(target, {c}) > 0 THEN regr_sxy(target, {c}) / "
        f"sqrt(regr_sxx(target, {c}) * regr_syy(target, {c})) END AS r FROM train"
        for c in APPS_NUMERIC if c != "target") + """)
SELECT column_name, missing, r,
       NOT (missing >= 0.5 AND NOT coalesce(abs(r) > 0.1, false) AND lower(column_name) NOT LIKE '%medi%') AS kept
FROM stats
"""

IMPUTE_WITH_INDICATORS_SQL = "WITH med AS (SELECT " + ", ".join(
    f"median(CASE WHEN isfinite({c}) THEN {c} END) AS m_{c}" for c in IMPUTED) + \
    " FROM applications WHERE target IS NOT NULL)\nSELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} ELSE m_{c} END AS {c}, CAST({c} IS NULL AS INTEGER) AS {c}_missing"
    for c in IMPUTED) + "\nFROM applications, med"

IMPUTE_UNKNOWN_CATEGORY_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" for c in UNKNOWN_FILLED) + " FROM applications"

MERGE_RARE_LEVELS_SQL = """
WITH rare AS (
  SELECT organization_type FROM applications
  WHERE target IS NOT NULL AND organization_type IS NOT NULL
  GROUP BY organization_type ORDER BY count(*), organization_type DESC LIMIT 3)
SELECT sk_id_curr,
       CASE WHEN organization_type IS NULL OR organization_type IN (SELECT organization_type FROM rare)
            THEN 'Others' ELSE organization_type END AS merged
FROM applications
"""

ONE_HOT_SQL = "WITH s AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT sk_id_curr, target, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM applications"
    for c in ONE_HOT) + """),
vocab AS (SELECT DISTINCT column_name, v AS level FROM s WHERE target IS NOT NULL AND v IS NOT NULL)
SELECT s.sk_id_curr, vocab.column_name, vocab.level, coalesce(CAST(s.v = vocab.level AS INTEGER), 0) AS value
FROM s JOIN vocab ON s.column_name = vocab.column_name
"""

ENCODE_FLAGS_SQL = """
SELECT sk_id_curr,
  CAST(CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS flag_own_car,
  CAST(CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS flag_own_realty,
  CAST(CASE code_gender WHEN 'F' THEN 1 ELSE 0 END AS INTEGER) AS code_gender
FROM applications
"""

MIN_MAX_SCALE_SQL = "WITH b AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED) + \
    " FROM applications WHERE target IS NOT NULL)\nSELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / CAST(hi_{c} - lo_{c} AS DOUBLE) END AS {c}"
    for c in SCALED) + "\nFROM applications, b"

PAIRWISE_PRODUCTS_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"CAST({a} AS DOUBLE) * {b} AS {a}_x_{b}"
    for i, a in enumerate(PRODUCT_INPUTS) for b in PRODUCT_INPUTS[i:]) + " FROM applications"

CLASS_SHARES_SQL = """
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM applications WHERE target IS NOT NULL GROUP BY target
"""

MISSING_REPORT_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n "
    f"FROM applications" for c in _columns("applications")) + """)
SELECT column_name, null_count, round(100.0 * null_count / n, 1) AS percent
FROM c WHERE null_count > 0 ORDER BY null_count DESC, column_name
"""

_FLOATS = _columns("applications", {"double"})
NONFINITE_REPORT_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE isnan({c})) AS nan_count, "
    f"count(*) FILTER (WHERE isinf({c})) AS inf_count FROM applications" for c in _FLOATS) + """)
SELECT * FROM c
UNION ALL
SELECT '_total', CAST(sum(nan_count) AS BIGINT), CAST(sum(inf_count) AS BIGINT) FROM c
"""

VALUE_COUNTS_SQL = """
SELECT organization_type AS value, count(*) AS count FROM applications
WHERE organization_type IS NOT NULL GROUP BY organization_type ORDER BY count DESC, value
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM applications"
    for c in APPS_NUMERIC)

HISTOGRAM_SQL = """
WITH v AS (SELECT amt_credit AS x FROM applications WHERE amt_credit IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN 10 ELSE 1 END AS nb FROM v),
binned AS (
  SELECT CASE WHEN hi > lo THEN least(CAST(floor((x - lo) / ((hi - lo) / nb)) AS INTEGER), nb - 1) ELSE 0 END
         AS bin
  FROM v, b),
grid AS (SELECT CAST(unnest(range(nb)) AS INTEGER) AS bin, lo, hi, nb FROM b)
SELECT grid.bin, lo + grid.bin * ((hi - lo) / nb) AS lower,
       CASE WHEN grid.bin = nb - 1 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / nb) END AS upper,
       count(binned.bin) AS count
FROM grid LEFT JOIN binned ON binned.bin = grid.bin
GROUP BY grid.bin, lo, hi, nb ORDER BY grid.bin
"""

KERNEL_DENSITY_SQL = """
WITH v AS (SELECT ext_source_2 AS x FROM applications WHERE ext_source_2 IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i, lo + i * (hi - lo) / 99.0 AS point FROM s, range(100) t(i))
SELECT point, avg(0.3989422804014327 * exp(-0.5 * pow((point - x) / h, 2)) / h) AS density
FROM g, v, s GROUP BY point ORDER BY point
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
     f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM applications")
    if a != b else
    f"SELECT '{a}' AS col_a, '{a}' AS col_b, CASE WHEN var_pop({a}) > 0 THEN 1.0 END AS r FROM applications"
    for a in CORR_COLUMNS for b in CORR_COLUMNS)

CROSSTAB_SQL = """
WITH p AS (SELECT CAST(name_income_type AS VARCHAR) AS a, CAST(target AS VARCHAR) AS b FROM applications
           WHERE name_income_type IS NOT NULL AND target IS NOT NULL),
la AS (SELECT DISTINCT a FROM p), lb AS (SELECT DISTINCT b FROM p)
SELECT la.a AS a_value, lb.b AS b_value, count(p.a) AS count
FROM la CROSS JOIN lb LEFT JOIN p ON p.a = la.a AND p.b = lb.b
GROUP BY la.a, lb.b
"""

CRAMERS_V_SQL = """
WITH p AS (SELECT CAST(name_income_type AS VARCHAR) AS a, CAST(target AS VARCHAR) AS b FROM applications
           WHERE name_income_type IS NOT NULL AND target IS NOT NULL),
n AS (SELECT count(*) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k FROM p),
ra AS (SELECT a, count(*) AS c FROM p GROUP BY a),
cb AS (SELECT b, count(*) AS c FROM p GROUP BY b),
cells AS (SELECT ra.a, cb.b, ra.c AS rc, cb.c AS cc, (SELECT count(*) FROM p WHERE p.a = ra.a AND p.b = cb.b) AS o
          FROM ra CROSS JOIN cb),
chi AS (SELECT sum(pow(o - rc * cc / n, 2) / (rc * cc / n)) AS chi2 FROM cells, n)
SELECT 'name_income_type' AS a, 'target' AS b,
  CASE WHEN n > 1 AND least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1 > 0 THEN
    sqrt(greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1))
         / (least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1)) END AS v
FROM chi, n
"""

_SCORED_CTE_SQL = """
scored AS (SELECT CAST(name_income_type AS VARCHAR) AS grp, 1.0 - ext_source_2 AS score, target AS label
           FROM applications WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL)
"""

ROC_CURVE_SQL = "WITH " + _SCORED_CTE_SQL + """,
t AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS n
      FROM scored),
s AS (SELECT DISTINCT score FROM scored)
SELECT CAST('inf' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT s.score,
  (SELECT count(*) FROM scored WHERE score >= s.score AND label <> 1) / (SELECT n FROM t),
  (SELECT count(*) FROM scored WHERE score >= s.score AND label = 1) / (SELECT p FROM t)
FROM s
"""

ROC_AUC_SQL = "WITH " + _SCORED_CTE_SQL + """,
g AS (SELECT grp, score, label FROM scored UNION ALL SELECT '_all', score, label FROM scored),
pairs AS (
  SELECT p.grp, sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS u
  FROM g p JOIN g q ON p.grp IS NOT DISTINCT FROM q.grp AND p.label = 1 AND q.label <> 1
  GROUP BY p.grp),
counts AS (SELECT grp, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1)
           AS negatives FROM g GROUP BY grp)
SELECT counts.grp, u / (positives * negatives) AS auc, positives, negatives
FROM counts JOIN pairs ON counts.grp IS NOT DISTINCT FROM pairs.grp
WHERE positives > 0 AND negatives > 0
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _SCORED_CTE_SQL + """,
c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM scored)
SELECT tp, fp, tn, fn, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM c
"""

CREDIT_FEATURE_TABLE_SQL = "WITH apps AS (SELECT DISTINCT * FROM applications), " + \
    _RATIOS_CTE_SQL.replace("FROM applications)", "FROM apps)") + """,
lp AS (SELECT sk_id_curr, min(days_instalment - days_entry_payment) AS late_payment FROM installments
       WHERE days_instalment IS NOT NULL AND days_entry_payment IS NOT NULL GROUP BY sk_id_curr),
dr AS (SELECT sk_id_curr, max(amt_credit_sum_debt / nullif(1 + amt_credit_sum, 0)) AS debt_ratio
       FROM bureau GROUP BY sk_id_curr),
bl AS (SELECT sk_id_curr, count(*) AS loans, count(*) FILTER (WHERE credit_active = 'Active') AS active
       FROM bureau GROUP BY sk_id_curr),
bm AS (SELECT b.sk_id_curr, avg(n) AS m
       FROM (SELECT sk_id_bureau, count(*) AS n FROM bureau_balance GROUP BY sk_id_bureau) x
       JOIN bureau b ON b.sk_id_bureau = x.sk_id_bureau GROUP BY b.sk_id_curr)
SELECT a.sk_id_curr, a.target, a.target IS NOT NULL AS is_train, r.credit_income_ratio,
       r.annuity_income_ratio, r.annuity_credit_ratio, r.employed_birth_ratio, lp.late_payment,
       dr.debt_ratio, coalesce(bl.loans, 0) AS bureau_loans, coalesce(bl.active, 0) AS bureau_active,
       bm.m AS balance_months_mean
FROM apps a
LEFT JOIN ratios r ON r.sk_id_curr = a.sk_id_curr
LEFT JOIN lp ON lp.sk_id_curr = a.sk_id_curr
LEFT JOIN dr ON dr.sk_id_curr = a.sk_id_curr
LEFT JOIN bl ON bl.sk_id_curr = a.sk_id_curr
LEFT JOIN bm ON bm.sk_id_curr = a.sk_id_curr
"""
