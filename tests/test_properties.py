"""Property tests: generated loose values against plain-Python statements of the rules. Each
example is a list of values checked in one Spark job."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradlens.functions import json_values as J
from gradlens.functions import text as T

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

number_like = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers().map(str),
    st.from_regex(r"[ \t]*[+-]?[0-9_]{0,4}(\.[0-9_]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]*", fullmatch=True),
    st.sampled_from(["nan", "-NaN", "inf", "Infinity", "-inf", "1.5d", "0x1p3", "", " ", "null", "1__0"]),
    st.text(max_size=6),
)


date_like = st.one_of(
    st.dates().map(lambda d: d.strftime("%B %d, %Y")),
    st.dates().map(lambda d: f"{d.strftime('%b')} {d.day}, {d.year}"),
    st.dates().map(lambda d: d.isoformat()),
    st.dates().map(lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.from_regex(r"[A-Za-z]{3,9} {1,2}[0-9]{1,2}, {1,2}[0-9]{4}", fullmatch=True),
    st.from_regex(r"[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}", fullmatch=True),
    st.text(max_size=12),
)


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.sampled_from([0.0, -0.0, 1.5, 0.25]),
              st.text(max_size=4)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=6)


@SETTINGS
@given(st.lists(json_values, min_size=1, max_size=40))
def test_truthiness_matches_python(spark, values):
    bodies = [json.dumps(v) for v in values]
    got = [r[0] for r in spark.createDataFrame([(b,) for b in bodies], "b string")
           .select(J.is_truthy(J.parse_element(F.col("b")))).collect()]
    assert got == [bool(v) for v in values]
