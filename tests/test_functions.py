"""Column functions on hand-made rows: name search, canonical ids, dates, words and care rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxonspark.functions import canonical_id, care_advice, is_valid_id, name_matches, words
from taxonspark.functions.care import FALLBACK_ADVICE


def one(spark, expr, *values, schema="v string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("out")).first()["out"]


NAME_CASES = [
    ("Rosaceae", "ROSA", True),
    ("Rosaceae", "r_sa", True),
    ("Rosaceae", "r%ae", True),
    ("Żyto", "ŻYTO", True),
    ("Żyto", "żyto", False),
    ("ツバキ科", "ツ_キ科", True),
    ("a\\b", "\\", True),
    ("a%b", "\\%", False),
    ("", "", True),
    ("Rosaceae", "nonexistent", False),
    (None, "", False),
]


@pytest.mark.parametrize("value,term,expected", NAME_CASES)
def test_name_matches(spark, value, term, expected):
    assert one(spark, name_matches("v", term), value) is expected
    # The term may also come from a column.
    got = one(spark, name_matches("v", F.col("t")), value, term, schema="v string, t string")
    assert got is expected


ID_CASES = [
    ("0f8fad5b-d9cb-469f-a165-70867728950e", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("0F8FAD5B-D9CB-469F-A165-70867728950E", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("{0f8fad5b-d9cb-469f-a165-70867728950e}", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("urn:uuid:0f8fad5b-d9cb-469f-a165-70867728950e", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("0f8fad5bd9cb469fa16570867728950e", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("  0f8fad5b-d9cb-469f-a165-70867728950e ", "0f8fad5b-d9cb-469f-a165-70867728950e", True),
    ("0f8fad5b-d9cb-469f-a165-7086772895", "0f8fad5b-d9cb-469f-a165-7086772895", False),
    ("not-a-uuid", "not-a-uuid", False),
    ("0f8fad5b-d9cb-469f-a165-70867728950g", "0f8fad5b-d9cb-469f-a165-70867728950g", False),
    ("", "", False),
    (None, None, False),
]


@pytest.mark.parametrize("value,canonical,valid", ID_CASES)
def test_canonical_ids(spark, value, canonical, valid):
    assert one(spark, canonical_id("v"), value) == canonical
    assert one(spark, is_valid_id("v"), value) is valid


DATE_CASES = [
    ("1998-02-03", dt.date(1998, 2, 3)),
    (" 1930-06-15T10:00:00", dt.date(1930, 6, 15)),
    ("1998-02-30", None),
    ("12/03/1998", None),
    ("1998", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_words_are_letter_and_digit_runs(spark):
    assert one(spark, words("v"), "Leaf-Spot, 2x ÉCLAT; yellow_ing") == ["leaf", "spot", "2x", "éclat", "yellow", "ing"]


CARE_CASES = [
    ("nutrient deficiency, may need water", ["Consider adjusting nutrient levels"]),
    ("overwatered with light stress", ["Review watering schedule", "Adjust lighting conditions"]),
    ("water the clover", ["Review watering schedule"]),
    ("pH drifting, harvest already done", ["Check and adjust soil/water pH levels", "Consider harvest timing evaluation"]),
    ("Nutrient Deficiency, low ph", [FALLBACK_ADVICE]),
    ("", [FALLBACK_ADVICE]),
]


@pytest.mark.parametrize("text,advice", CARE_CASES)
def test_care_rules(spark, text, advice):
    assert one(spark, care_advice("v"), text) == advice


def _like_model(value, term):
    """Plain-Python LIKE '%term%': % any run, _ one character, no escape, only A-Z fold case."""
    import re

    if value is None or term is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.translate(fold))
    return re.fullmatch(".*" + pattern + ".*", value.translate(fold), re.DOTALL) is not None


def test_name_matches_agrees_with_a_plain_model_on_random_pairs(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["a", "A", "b", "B", "ë", "Ë", "%", "_", "\\", " ", "试", "\n", "z"]
    pairs = [
        ("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))),
         "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4))))
        for _ in range(400)
    ]
    df = spark.createDataFrame(pairs, "v string, t string")
    got = [r["m"] for r in df.select(name_matches("v", F.col("t")).alias("m")).collect()]
    want = [_like_model(v, t) for v, t in pairs]
    assert got == want


def test_an_id_followed_by_a_line_feed_is_not_valid(spark):
    from taxonspark.functions.ids import is_valid_id

    good = "00000000-0000-4000-8000-000000000001"
    rows = spark.createDataFrame([(good,), (good + "\n",), (good.replace("-", "") + "\n",)], "id string")
    assert [r[0] for r in rows.select(is_valid_id("id")).collect()] == [True, False, False]
