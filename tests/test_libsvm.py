"""LIBSVM parsing: well-formed lines, every kind of malformed line, and round trips."""

from pyspark.sql import functions as F

from kestrel.sources.libsvm import format_libsvm, parse_libsvm

# Made-up lines covering the accepted forms and each rejection rule.
LINES = [
    (1, "1.0 1:2 3:0.5", True, 1.0, [2.0, 0.0, 0.5, 0.0]),
    (2, "1 4:1e2 ", True, 1.0, [0.0, 0.0, 0.0, 100.0]),
    (3, "2.0", True, 2.0, [0.0, 0.0, 0.0, 0.0]),
    (4, "0.0 1=2", False, None, None),
    (5, "0.0 1:abc", False, None, None),
    (6, "0.0 2:", False, None, None),
    (7, "", False, None, None),
    (8, "0.0 3:1 2:1", False, None, None),
    (9, "0.0 5:1", False, None, None),
    (10, "0.0 0:1", False, None, None),
    (11, "0.0  1:1", False, None, None),
    (12, "x 1:1", False, None, None),
    (13, "1.0 2:1 2:3", False, None, None),
    (14, "1.0 1:1e999", False, None, None),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, line) for i, line, *_ in LINES], "id int, line string")
    got = {r.id: (r.well_formed, r.label, r.features) for r in parse_libsvm(df, 4).collect()}
    for i, _, ok, label, feats in LINES:
        assert got[i] == (ok, label, feats), i


def test_format_then_parse_round_trip(spark):
    rows = [(1, 1.0, [0.0, 2.5, 0.0, -1.0]), (2, 0.0, [0.0, 0.0, 0.0, 0.0]), (3, 2.0, [1e-3, 4.0, 5.0, 6.0])]
    df = spark.createDataFrame(rows, "id int, label double, features array<double>")
    lines = df.select("id", format_libsvm(F.col("label"), F.col("features")).alias("line"))
    back = {r.id: (r.label, r.features) for r in parse_libsvm(lines, 4).collect()}
    assert back == {i: (lab, f) for i, lab, f in rows}


def test_very_long_malformed_line_is_quarantined(spark):
    # A made-up line: 100,000 good tokens and a bad one.
    line = "1 " + " ".join(["1:1"] * 100_000) + " x"
    row = parse_libsvm(spark.createDataFrame([(line,), ("1 2:3.5",)], "line string"), 3).select("features", "well_formed").collect()
    assert [r.well_formed for r in row] == [False, True] and row[1].features == [0.0, 3.5, 0.0]
