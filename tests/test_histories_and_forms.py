import re

import pytest
from lodestar.operators.credit import loan_arrears
from lodestar.operators.oversample import balance_classes
from lodestar.plans import credit_history


def test_compact_types(spark, sf001, tmp_path):
    found = {r[0]: (r[1], r[2]) for r in credit_history.compact_types(spark, sf001, str(tmp_path / "t")).collect()}
    assert found["sk_id_curr"] == ("int", "id") and found["code_gender"] == ("string", "categorical")
    assert found["amt_credit"] == ("float", "numeric") and found["reg_city_not_work_city"] == ("boolean", "categorical")
    assert dict(spark.read.parquet(str(tmp_path / "t")).dtypes) == {c: t for c, (t, _) in found.items()}


def test_balanced_classes_lie_between_rare_rows(spark):
    rows = [(i, int(i % 10 == 0), float(i % 97), i % 13 if i % 7 else None, "ab"[i % 2]) for i in range(1000)]
    found = balance_classes(spark.createDataFrame(rows, "id long, y int, a double, b int, c string"), "y", "id").toPandas()
    assert (found["y"].value_counts() == 900).all() and found["id"].notna().sum() == 1000
    made, rare = found[found["synthetic"]], found[(found["y"] == 1) & ~found["synthetic"]]
    assert made["a"].between(rare["a"].min(), rare["a"].max()).all() and set(made["c"]) <= set(rare["c"])
    assert made["a"].nunique() > 400


def test_early_payments_cover_later_instalments(spark):
    rows = [(1, 1, 1, -100.0, -130.0, 50.0, 80.0), (1, 1, 2, -70.0, -60.5, 50.0, 10.0), (1, 1, 2, -69.0, -50.0, 50.0, 5.0),
            (1, 1, 3, -10.0, None, 20.0, None), (1, 2, 1, -5.0, -5.0, 9.0, 9.0), (1, 3, 1, 5.0, -5.0, 9.0, 9.0)]
    found = loan_arrears(spark.createDataFrame(
        rows + rows[:1], "sk_id_curr long, sk_id_prev long, num_instalment_number int, days_instalment double, "
                         "days_entry_payment double, amt_instalment double, amt_payment double"))
    # Owed: 20 from day -70, 10 from -61, 5 from -50, 25 from -10.
    assert sorted(map(tuple, found.collect())) == [(1, 1, 25.0, 70, 70, 25.0), (1, 2, 0.0, 0, 0, 0.0)]
