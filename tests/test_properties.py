"""Property tests: the Spark cleaning expressions agree with plain Python
statements of the same rules on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.functions import cleaning
from reelhouse.sources import specs

ALPHABET = list("0123456789-.,\"[]|\\N aé港\t") + ["\\N", '","', '["', '"]', "Actor", "007"]
texts = st.lists(st.sampled_from(ALPHABET), max_size=8).map("".join)
batches = st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40)


def py_null(v):
    return None if v is None or v in ("\\N", "") else v


def py_int(v):
    v = py_null(v)
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def py_decimal(v):
    v = py_null(v)
    if v is None or not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None
    return float(v)


def py_flag(v):
    return {"1": True, "0": False}.get(py_null(v))


def py_list(v):
    v = py_null(v)
    return None if v is None else v.split(",")


def py_unwrapped(v):
    v = py_null(v)
    return None if v is None else re.sub(r'\["|"\]', "", v).split('","')


def py_tokenized(v):
    v = py_null(v)
    if v is None:
        return None
    return [x for x in re.sub(r'\["|"\]', "", v.replace('","', "|")).split("|") if x != ""]


def py_stripped(v):
    v = py_null(v)
    return None if v is None else [x.replace('"', "") for x in re.sub(r"\[|\]", "", v).split('","')]


def _spark_values(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *exprs).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(batches)
def test_typed_fields_follow_the_rules(spark, values):
    got = _spark_values(spark, values,
                        cleaning.typed(specs.INT, "v"), cleaning.typed(specs.DECIMAL, "v"),
                        cleaning.typed(specs.FLAG, "v"), cleaning.typed(specs.LIST, "v"),
                        cleaning.typed(specs.TEXT, "v"))
    for v, row in zip(values, got):
        assert row == (py_int(v), py_decimal(v), py_flag(v), py_list(v), py_null(v)), v


@settings(max_examples=25, deadline=None)
@given(batches)
def test_character_decoders_follow_the_rules(spark, values):
    got = _spark_values(spark, values,
                        cleaning.characters_unwrapped(cleaning.marker_to_null("v")),
                        cleaning.characters_tokenized(cleaning.marker_to_null("v")),
                        cleaning.characters_stripped(cleaning.marker_to_null("v")))
    for v, row in zip(values, got):
        assert row == (py_unwrapped(v), py_tokenized(v), py_stripped(v)), v


@settings(max_examples=25, deadline=None)
@given(batches)
def test_bad_values_are_present_fields_that_clean_to_null(spark, values):
    got = _spark_values(spark, values, cleaning.is_bad_value(specs.INT, "v"),
                        cleaning.is_bad_value(specs.FLAG, "v"), cleaning.is_bad_value(specs.TEXT, "v"))
    for v, (bad_int, bad_flag, bad_text) in zip(values, got):
        present = py_null(v) is not None
        assert bad_int == (present and py_int(v) is None), v
        assert bad_flag == (present and py_flag(v) is None), v
        assert bad_text is False
