"""Property tests: the text conversions agree with plain Python versions of their rules."""

import re

from hypothesis import given, settings, strategies as st

from marketlake.functions.convert import ipv4_to_number, quantity_int

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def python_quantity(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def python_ipv4(text):
    if not re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", text):
        return None
    parts = [int(p) for p in text.split(".")]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]


quantity_texts = st.one_of(
    st.none(),
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33).map(str),
    st.builds(lambda pad_l, n, pad_r: pad_l + n + pad_r,
              st.sampled_from(["", " ", "  ", "\t"]),
              st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True),
              st.sampled_from(["", " ", "\n"])),
    st.text(alphabet="0123456789.+- ａ３", max_size=6),
)

host_texts = st.one_of(
    st.builds(lambda *o: ".".join(str(x) for x in o),
              *[st.integers(min_value=0, max_value=300)] * 4),
    st.from_regex(r"[0-9]{1,4}(\.[0-9]{1,4}){2,4}", fullmatch=True),
    st.text(alphabet="0123456789.:abcdef-", max_size=12),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(quantity_texts, min_size=1, max_size=60))
def test_quantity_conversion_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(quantity_int("q")).collect()]
    assert got == [python_quantity(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(host_texts, min_size=1, max_size=60))
def test_ipv4_matches_rule(spark, hosts):
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = [r[0] for r in df.select(ipv4_to_number("h")).collect()]
    assert got == [python_ipv4(h) for h in hosts]
