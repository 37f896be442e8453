import re

from pyspark.sql import functions as F

from tessera.functions.parsing import number_characters, whitespace_fields


def test_whitespace_fields_and_number_characters(spark):
    lines = ["  12 3.5\t-7  ", "a1b2 $-1,234.5% $9", "", " \x0b", "x . 1.2.3(e)", "\t42\r"]
    df = spark.createDataFrame([(s,) for s in lines], "line STRING").select(
        "line", whitespace_fields(F.col("line")).alias("f"))
    for r in df.select("line", "f", number_characters(F.col("f")).alias("n")).collect():
        fields = r.line.split() or [""]
        assert r.f == fields
        assert r.n == [re.sub(r"[^0-9.-]", "", t) for t in fields]
