"""Lenient number parsing equals a decimal reference on generated text."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.functions.parsing import money, truncated_int, zoned_timestamp
from quayline.operators.events import decode_events

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

digits = st.text("0123456789", min_size=1, max_size=12)
numbers = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.one_of(st.just(""), st.just("."), digits.map(lambda d: "." + d)),
    st.one_of(st.just(""), st.integers(-30, 12).map(lambda e: f"e{e}")),
    st.sampled_from(["", " ", "  "]),
)
junk = st.sampled_from(["n/a", "1,234.00", "five", "", " ", ".", "-", "1e", "e5", "NaN", "Infinity", "12abc"])
texts = st.lists(st.one_of(numbers, junk), min_size=1, max_size=40)


def reference_int(text):
    try:
        value = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    if not value.is_finite():
        return None
    whole = int(value)  # truncates toward zero
    return whole if INT_MIN <= whole <= INT_MAX else None


def reference_money(text):
    try:
        value = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    if not value.is_finite():
        return None
    rounded = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return rounded if abs(rounded) < decimal.Decimal(10) ** 10 else None


@settings(max_examples=25, deadline=None)
@given(texts)
def test_numbers_match_decimal_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", truncated_int(F.col("t")).alias("i"), money(F.col("t")).alias("m")).collect()
    for row in rows:
        assert row.i == reference_int(row.t), row
        assert row.m == reference_money(row.t), row


def test_zoned_timestamps(spark):
    samples = {
        "2025-08-08T11:56:44.849840Z": "2025-08-08 11:56:44.849840",
        "2025-08-08T11:56:44-05:00": "2025-08-08 16:56:44",
        "2025-08-08T11:56:44.8+02:00": "2025-08-08 09:56:44.800000",
        "2025-08-08T11:56:44": None,
        "2025-08-08": None,
        "2025-08-08T11:56:44.1234567Z": None,
        "not-a-date": None,
        "": None,
        "2025-02-30T10:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in samples], "t string")
    got = {r.t: r.ts for r in df.select("t", F.date_format(zoned_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("ts")).collect()}
    for text, expected in samples.items():
        if expected is None:
            assert got[text] is None, text
        else:
            assert got[text].rstrip("0").rstrip(".") == expected.rstrip("0").rstrip("."), text


def test_envelopes_are_whole_objects_with_exact_numbers(spark):
    # Made-up message bodies.
    long_number = '{"event_id":"a","payload":{"n":0.12345678901234567891,"big":1e400,"in":{"x":1.50,"s":"a, 5 \\"7\\" 8"},"t":" -3, 4 ","b":true,"z":null,"k 5":7}}'
    bodies = {
        long_number: ("a", {"n": "0.12345678901234567891", "big": "1e400", "in": '{"x":1.50,"s":"a, 5 \\"7\\" 8"}', "t": " -3, 4 ", "b": "true", "z": None, "k 5": "7"}),
        ' {"event_id":"b","payload":{"n":2.5}} ': ("b", {"n": "2.5"}),
        '{"event_id":"b"}] junk': (None, None),
        '{"event_id":"b"} junk': (None, None),
        '{"event_id":"b"},{"event_id":"c"}': (None, None),
        '{"event_id":"b"},{"event_id":"c"}] junk': (None, None),
        '{"event_id":"b","payload":{"n":0123456789012345678}}': (None, None),
        "null": (None, None), "[]": (None, None), "": (None, None), '"text"': (None, None),
        '{"event_id":"b","payload":[1]}': ("b", None),
    }
    messages = spark.createDataFrame([(k, body.encode()) for k, body in enumerate(bodies)], "k int, value binary")
    found = decode_events(messages.orderBy("k").coalesce(1)).select("event_id", "payload").collect()
    assert [tuple(row) for row in found] == list(bodies.values())
