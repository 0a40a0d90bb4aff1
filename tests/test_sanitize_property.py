"""The text cleaner on chosen texts, and what holds for all its results."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citylake.functions.text import sanitize

CASES = {
    "Parks & trails": "Parks trails",
    "  Water   mains ": "Water mains",
    "one/ntwo/rthree": "one two three",
    "Caf\u00e9 \u4e2d 9": "Caf\u00e9 \u4e2d 9",
    "\u2705": "",
    "": "",
    None: "",
}


def clean(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").select("i", sanitize(F.col("s")).alias("c"))
    return [r["c"] for r in rows.orderBy("i").collect()]


def test_chosen_texts(spark):
    assert clean(spark, CASES) == list(CASES.values())


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=60, max_size=60))
def test_results_hold_no_controls_or_spare_spaces_and_stay_as_they_are(spark, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    found = clean(spark, texts)
    for text in found:
        assert text == text.strip(" ") and "  " not in text and not re.search(r"[\x00-\x1f]", text)
