"""The quote-aware split against Python's csv reader on generated lines."""

from __future__ import annotations

import csv

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from navspark.functions.text import split_fields

# Field text without quotes, separators or line breaks; quoted fields may
# hold separators and doubled quotes.
plain = st.text(alphabet=st.characters(blacklist_characters='";\r\n', blacklist_categories=("Cs",)), max_size=6)
inner = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=6)
quoted = inner.map(lambda t: '"' + t.replace('"', '""') + '"')
field = st.one_of(plain, quoted)
line = st.lists(field, min_size=1, max_size=6).map(";".join)


def brute_force(text: str) -> list[str]:
    row = next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True, strict=True))
    return [f.strip(" \t\r") for f in row] if row else [""]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=(Phase.explicit, Phase.generate))
@given(lines=st.lists(line, min_size=200, max_size=200))
def test_quoted_split_equals_csv_reader(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(split_fields(F.col("line"), quoted=True)).collect()]
    want = [brute_force(x) for x in lines]
    bad = [(x, g, w) for x, g, w in zip(lines, got, want) if g != w]
    assert not bad, bad[:3]
