"""Consumer-credit features: applicant ratios and per-client blocks from child tables.

Every child table (bureau, bureau_balance, installments) is reduced to one row
per key before it is joined, so joins never multiply rows and a client with a
third of all child rows only weighs on the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators import features as fe

KEY = "sk_id_curr"
EMPLOYED_UNKNOWN = 365243  # days_employed value that means "not employed"

RATIO_COLUMNS = ["credit_income_ratio", "annuity_income_ratio", "annuity_credit_ratio",
                 "employed_birth_ratio"]


def labelled(apps: DataFrame, label: str = "target") -> DataFrame:
    return apps.where(F.col(label).isNotNull())


def raw_ratios() -> dict[str, Column]:
    employed = F.when(F.col("days_employed") != EMPLOYED_UNKNOWN, F.col("days_employed"))
    def d(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    return {
        "credit_income_ratio": d(F.col("amt_credit"), F.col("amt_income_total")),
        "annuity_income_ratio": d(F.col("amt_annuity"), F.col("amt_income_total")),
        "annuity_credit_ratio": d(F.col("amt_annuity"), F.col("amt_credit")),
        "employed_birth_ratio": d(employed, F.col("days_birth")),
    }


def ratio_features(apps: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """The four ratios per applicant; NULL or non-finite ratios take the training median."""
    exprs = raw_ratios()
    medians = fe.fit_medians(train if train is not None else labelled(apps), exprs)
    return apps.select(KEY, *[fe.impute(e, medians[n]).alias(n) for n, e in exprs.items()])


def late_payment(inst: DataFrame) -> DataFrame:
    """Smallest gap between due day and payment day per client; negative means late."""
    ok = F.col("days_instalment").isNotNull() & F.col("days_entry_payment").isNotNull()
    return (inst.where(ok).groupBy(KEY)
            .agg(F.min(F.col("days_instalment") - F.col("days_entry_payment")).alias("late_payment")))


def debt_ratio(bureau: DataFrame) -> DataFrame:
    """Largest debt / (1 + credit) per client over rows with both values."""
    r = F.try_divide(F.col("amt_credit_sum_debt"), F.lit(1.0) + F.col("amt_credit_sum"))
    return bureau.groupBy(KEY).agg(F.max(r).alias("debt_ratio"))


def credit_utilization(bureau: DataFrame, balance: DataFrame, months: int = 2) -> DataFrame:
    """Largest balance / (1 + limit) per client over credits reported in the last ``months`` months.

    Credits count when their monthly status table has a row at
    ``months_balance >= -months``; the balance is the credit's current debt and
    the limit its credit-card limit.
    """
    recent = balance.where(F.col("months_balance") >= -months).select("sk_id_bureau").distinct()
    r = F.try_divide(F.col("amt_credit_sum_debt"), F.lit(1.0) + F.col("amt_credit_sum_limit"))
    return (bureau.join(recent, "sk_id_bureau", "left_semi")
            .groupBy(KEY).agg(F.max(r).alias("credit_utilization")))


STATUSES = ["C", "0", "X", "1", "2", "3", "4", "5"]


def loan_balance_summary(balance: DataFrame) -> DataFrame:
    """Per credit: months of status rows, mean month offset, and the share of each status."""
    return balance.groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("months_balance").cast("double")).alias("months_balance_mean"),
        *[(F.count_if(F.col("status") == s) / F.count(F.lit(1))).alias(f"status_share_{s}") for s in STATUSES])


def balance_two_level(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per-credit balance summaries attached to clients, then averaged per client (means of means)."""
    per_loan = loan_balance_summary(balance)
    loans = bureau.select("sk_id_bureau", KEY).join(per_loan, "sk_id_bureau", "inner")
    vals = ["months", "months_balance_mean"] + [f"status_share_{s}" for s in STATUSES]
    return loans.groupBy(KEY).agg(F.count(F.lit(1)).alias("loans"),
                                  *[F.avg(F.col(v).cast("double")).alias(f"{v}_mean") for v in vals])


def bureau_counts(bureau: DataFrame) -> DataFrame:
    return bureau.groupBy(KEY).agg(F.count(F.lit(1)).alias("bureau_loans"),
                                   F.count_if(F.col("credit_active") == "Active").alias("bureau_active"))


def balance_months_mean(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    per_loan = balance.groupBy("sk_id_bureau").agg(F.count(F.lit(1)).alias("months"))
    return (bureau.select("sk_id_bureau", KEY).join(per_loan, "sk_id_bureau", "inner")
            .groupBy(KEY).agg(F.avg(F.col("months").cast("double")).alias("balance_months_mean")))


def distinct_applicants(apps: DataFrame) -> DataFrame:
    """One row per applicant: exact copies collapse, and a key still repeated keeps its greatest row."""
    d = apps.dropDuplicates()
    cols = [c for c in d.columns if c != KEY]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_r")
    return d.groupBy(KEY).agg(best).select(KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])


FEATURE_COLUMNS = RATIO_COLUMNS + ["late_payment", "debt_ratio", "bureau_loans", "bureau_active",
                                   "balance_months_mean"]


def credit_feature_table(apps: DataFrame, bureau: DataFrame, balance: DataFrame,
                         inst: DataFrame) -> DataFrame:
    """One feature row per applicant; every applicant is kept, with or without child rows."""
    apps = distinct_applicants(apps)
    base = apps.select(KEY, "target", F.col("target").isNotNull().alias("is_train"))
    out = (base.join(ratio_features(apps), KEY, "left")
           .join(late_payment(inst), KEY, "left")
           .join(debt_ratio(bureau), KEY, "left")
           .join(bureau_counts(bureau), KEY, "left")
           .join(balance_months_mean(bureau, balance), KEY, "left"))
    return out.select(KEY, "target", "is_train", *RATIO_COLUMNS, "late_payment", "debt_ratio",
                      F.coalesce("bureau_loans", F.lit(0)).cast("bigint").alias("bureau_loans"),
                      F.coalesce("bureau_active", F.lit(0)).cast("bigint").alias("bureau_active"),
                      "balance_months_mean")


def orphan_bureau_rows(bureau: DataFrame, apps: DataFrame) -> DataFrame:
    """Bureau rows per sk_id_curr that has no applicant."""
    return (bureau.join(apps.select(KEY).distinct(), KEY, "left_anti")
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")))


def loan_arrears(installments: DataFrame) -> DataFrame:
    """How much and how long each earlier loan was in arrears before the application.

    An instalment falls due once, on its earliest day and with its greatest
    amount. Arrears are all amounts due so far minus all payments so far, so early
    payments cover later instalments; less than 0.01 is none. They change only on
    days with a due amount or a payment and are followed from one such day to the
    next. Rows without a day or without a payment's amount count as neither.
    """
    loan = ["sk_id_curr", "sk_id_prev"]
    rows = installments.distinct()
    amount = lambda c: c.cast("decimal(20, 6)")  # exact sums
    due = (rows.groupBy(*loan, "num_instalment_number")
           .agg(F.floor(F.min("days_instalment")).alias("day"), amount(F.max("amt_instalment")).alias("change"))
           .select(*loan, "day", "change", F.lit(True).alias("due")))
    paid = rows.where("days_entry_payment is not null and amt_payment is not null").select(
        *loan, F.floor("days_entry_payment").alias("day"), (-amount(F.col("amt_payment"))).alias("change"),
        F.lit(False).alias("due"))
    changes = (due.unionByName(paid).where("day < 0").groupBy(*loan, "day")
               .agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"), F.max("due").alias("due")))

    by_day = Window.partitionBy(*loan).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = F.sum("change").over(so_far)
    spans = changes.select(
        *loan, "day", (F.coalesce(F.lead("day").over(by_day), F.lit(0)) - F.col("day")).alias("days"),
        F.max("due").over(so_far).alias("begun"), F.when(owed >= 0.01, owed).otherwise(0).cast("double").alias("arrears"))
    # Spans in a row with arrears share the number of spans without any before them.
    stretch = F.count_if(F.col("arrears") == 0).over(so_far).alias("stretch")
    stretches = spans.where("begun").select("*", stretch).groupBy(*loan, "stretch").agg(
        F.max("arrears").alias("most"), F.sum(F.when(F.col("arrears") > 0, F.col("days")).otherwise(0)).alias("days"),
        F.max(F.struct("day", "arrears")).alias("last"))
    return stretches.groupBy(*loan).agg(
        F.max("most").alias("max_arrears"), F.sum("days").alias("days_in_arrears"), F.max("days").alias("longest_arrears"),
        F.max("last")["arrears"].alias("open_arrears"))
