import pytest
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_reading
from tidewater.operators import ingest

CASES = [
    ("s1,1,2", ("s1", 1, 2, None)),
    ("s1,1,2,extra", ("s1", 1, 2, None)),
    ("s1,+1,-2", ("s1", 1, -2, None)),
    (",1,2", ("", 1, 2, None)),
    ("s1,1,2,,", ("s1", 1, 2, None)),
    ("s1, 1,2", (None, None, None, "bad_number")),
    ("s1,1", (None, None, None, "missing_field")),
    ("s1,1,,", (None, None, None, "missing_field")),
    ("", (None, None, None, "missing_field")),
    ("s1,1,1.5", (None, None, None, "bad_number")),
    ("s1,1,2\r", (None, None, None, "bad_number")),
    ("s1,,2", (None, None, None, "bad_number")),
    ("s1,١٢,2", (None, None, None, "bad_number")),
    ("s1,1,2147483648", (None, None, None, "out_of_range")),
    ("s1,9223372036854775808,1", (None, None, None, "out_of_range")),
    ("s1,-9223372036854775808,-2147483648", ("s1", -9223372036854775808, -2147483648, None)),
    ('"s1",1,2', ('"s1"', 1, 2, None)),
    (" S1 ,1,2", (" S1 ", 1, 2, None)),
    ("id,ts,vc", (None, None, None, "bad_number")),
]


def test_line_parse_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "seq long, value string")
    got = [tuple(r.p) for r in df.orderBy("seq").select(parse_reading("value").alias("p")).collect()]
    assert got == [expected for _, expected in CASES]


def test_strict_parse_fails_on_a_bad_line(spark):
    df = spark.createDataFrame([(0, "s1,1,2"), (1, "s1, 1,2")], "seq long, value string")
    with pytest.raises(Exception, match="s1, 1,2"):
        ingest.parse_strict(df).count()


def test_strict_parse_of_good_lines(spark):
    df = spark.createDataFrame([(0, "s1,1,2"), (1, "s1,1,2")], "seq long, value string")
    assert [tuple(r) for r in ingest.parse_strict(df).orderBy("seq").collect()] == [
        (0, "s1", 1, 2), (1, "s1", 1, 2)]


def test_ingest_counts_each_delivery_once(spark, tmp_path):
    rows = [(1, "f", "s1,1,2"), (1, "f", "s1,1,2"), (2, "f", "s1,x,2"), (3, "f", "s1,1,2")]
    df = spark.createDataFrame(rows, "seq long, file string, value string").withColumn(
        "proc_time", F.current_timestamp())
    out = ingest.write_ingest(df, str(tmp_path / "ingest"))
    both = spark.read.parquet(out)
    valid = both.where("outcome = 'valid'")
    bad = both.where("outcome = 'quarantined'")
    assert sorted(r.seq for r in valid.collect()) == [1, 3]
    assert [(r.seq, r.reason) for r in bad.collect()] == [(2, "bad_number")]
