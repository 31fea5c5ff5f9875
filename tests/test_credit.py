import pytest

from lodestar.plans import credit
from tests.oracle import assert_same

CASES = [
    (credit.late_payment, credit.LATE_PAYMENT_SQL),
    (credit.debt_ratio, credit.DEBT_RATIO_SQL),
    (credit.bureau_numeric_aggregates, credit.BUREAU_NUMERIC_AGGREGATES_SQL),
    (credit.bureau_category_shares, credit.BUREAU_CATEGORY_SHARES_SQL),
    (credit.balance_two_level, credit.BALANCE_TWO_LEVEL_SQL),
    (credit.ratio_features, credit.RATIO_FEATURES_SQL),
    (credit.sparse_columns, credit.SPARSE_COLUMNS_SQL),
    (credit.screen_sparse_features, credit.SCREEN_SPARSE_FEATURES_SQL),
    (credit.impute_with_indicators, credit.IMPUTE_WITH_INDICATORS_SQL),
    (credit.impute_unknown_category, credit.IMPUTE_UNKNOWN_CATEGORY_SQL),
    (credit.merge_rare_levels, credit.MERGE_RARE_LEVELS_SQL),
    (credit.one_hot, credit.ONE_HOT_SQL),
    (credit.encode_flags, credit.ENCODE_FLAGS_SQL),
    (credit.min_max_scale, credit.MIN_MAX_SCALE_SQL),
    (credit.pairwise_products, credit.PAIRWISE_PRODUCTS_SQL),
    (credit.class_shares, credit.CLASS_SHARES_SQL),
    (credit.missing_report, credit.MISSING_REPORT_SQL),
    (credit.nonfinite_report, credit.NONFINITE_REPORT_SQL),
    (credit.value_counts, credit.VALUE_COUNTS_SQL),
    (credit.describe_numeric, credit.DESCRIBE_NUMERIC_SQL),
    (credit.histogram, credit.HISTOGRAM_SQL),
    (credit.kernel_density, credit.KERNEL_DENSITY_SQL),
    (credit.correlation_matrix, credit.CORRELATION_MATRIX_SQL),
    (credit.crosstab, credit.CROSSTAB_SQL),
    (credit.cramers_v, credit.CRAMERS_V_SQL),
    (credit.roc_curve, credit.ROC_CURVE_SQL),
    (credit.roc_auc, credit.ROC_AUC_SQL),
    (credit.classification_report, credit.CLASSIFICATION_REPORT_SQL),
    (credit.credit_feature_table, credit.CREDIT_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
