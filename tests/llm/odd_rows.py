import pytest
from pyspark.sql import functions as F


@pytest.fixture
def docs(spark):
    """Documents with clashing extra columns from (doc_id, text) pairs."""

    def make(rows):
        frame = spark.createDataFrame([(i, t, "s1") for i, t in rows], "doc_id long, text string, source string")
        clashing = ["row", "text_hash", "live", "turn", "print", "toxic", "segment", "document"]
        return frame.withColumns({name: F.lit(7) for name in clashing})

    return make


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id here"), (5, "ü日本 👍 ñ"), (6, "word " * 30_000)]
