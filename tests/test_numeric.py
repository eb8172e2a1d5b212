from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter.functions.numeric import parse_number, rounded_mean, rounded_ratio, text_to_cents


def exact_mean(values):
    return float((Decimal(sum(values)) / Decimal(len(values)) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=12), min_size=1, max_size=6))
def test_rounded_mean_is_exact_half_away_from_zero(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    frame = spark.createDataFrame(rows, "g int, cents long")
    got = dict(
        frame.groupBy("g").agg(rounded_mean(F.sum("cents"), F.count("cents")).alias("m")).select("g", "m").collect()
    )
    assert got == {g: exact_mean(values) for g, values in enumerate(groups)}


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 10**12), st.integers(1, 10**9))
def test_rounded_ratio_is_exact(spark, numerator, denominator):
    frame = spark.createDataFrame([(numerator, denominator)], "n long, d long")
    got = frame.select(rounded_ratio(F.col("n"), F.col("d"))).first()[0]
    want = float((Decimal(numerator) / Decimal(denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got == want


def test_number_text_rules(spark):
    texts = ["23.45", " 7 ", "\t1e2\n", ".5", "5.", "+3.25", "-0.5", "", "n/a", "$9.99", "1e", "+-1", ".", "1.2.3", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    doubles = [r[0] for r in frame.select(parse_number(F.col("t"))).collect()]
    assert doubles == [23.45, 7.0, 100.0, 0.5, 5.0, 3.25, -0.5] + [None] * 8
    cents = [r[0] for r in frame.select(text_to_cents(F.col("t"))).collect()]
    assert cents == [2345, 700, 10000, 50, 500, 325, -50] + [None] * 8
