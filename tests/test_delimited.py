"""Headerless delimited text: exact round trips and fail-fast reads of malformed lines."""

import os
import tempfile

import pytest

from kestrel.sources.delimited import read_delimited, read_labeled_vectors, write_delimited

SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_ts bigint"


def _write_lines(lines):
    folder = tempfile.mkdtemp(prefix="kestrel-text-")
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


@pytest.mark.parametrize("sep", ["\t", "::", "|", ","])
def test_round_trip(spark, sep):
    rows = [(1, 10, 5, 1600000000), (2, 20, 1, 1600000001), (3, 30, 3, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="kestrel-rt-"), "out")
    write_delimited(df, path, sep)
    back = read_delimited(spark, path, sep, SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == rows
    with open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0]) as f:
        first = f.readline()
    assert not first.startswith("user_id")


@pytest.mark.parametrize("bad", ["1::10::5", "1::10::5::7::9", "1::x::5::7", "1::10::5.5::7", ""])
def test_malformed_line_fails(spark, bad):
    folder = _write_lines(["1::10::5::7", bad])
    with pytest.raises(Exception):
        read_delimited(spark, folder, "::", SCHEMA).collect()


def test_labeled_vectors(spark):
    folder = _write_lines(["1.0,0.5 2 3e-1", "0,0 0 0"])
    rows = sorted((r.label, r.features) for r in read_labeled_vectors(spark, folder).collect())
    assert rows == [(0.0, [0.0, 0.0, 0.0]), (1.0, [0.5, 2.0, 0.3])]
    with pytest.raises(Exception):
        read_labeled_vectors(spark, _write_lines(["1.0 0.5 2"])).collect()
