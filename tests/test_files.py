from collections import Counter
from lodestar.sources.files import read_csv, write_csv


def test_csv_keeps_every_character(spark, tmp_path):
    # Cells made up to hold what CSV files tend to lose.
    cells = [None, "", " ", '"', '""', "\\", '\\"', "a,b", "a\nb", "a\r\nb", "a\rb", "\n", "\r", " a ", "\t", "#x", "é ß😀",
             "null", "\\N", "a\\", '"a"', ",", "'"]
    rows = [(a, b) for a in cells for b in cells] * 2
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"), rows_per_file=100)
    assert Counter(map(tuple, read_csv(spark, str(tmp_path / "t"), "a string, b string").collect())) == Counter(rows)
