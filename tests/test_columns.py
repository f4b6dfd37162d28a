import json

import pytest
from pyspark.sql import types as T

from tablesync.operators.columns import align_columns, conform_types, plan_columns, stringify_columns


def test_align_matches_names_case_insensitively(spark):
    src = spark.createDataFrame([(1, "a", "x", 5), (1, None, "y", 6)], "ID int, Name string, extra string, rv bigint")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("note", T.StringType())])
    out = align_columns(src, target, not_writable=("rv",))
    assert out.schema == target
    assert sorted(out.collect(), key=str) == sorted([(1, "a", None), (1, None, None)], key=str)


def test_exclusion_is_exact_and_no_shared_column_fails(spark):
    src = spark.createDataFrame([(1, "a")], "id int, name string")
    target = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    plan = plan_columns(src.schema, target, exclude=("NAME",))
    assert plan.copied_targets == ("id",)
    with pytest.raises(ValueError):
        plan_columns(src.schema, T.StructType([T.StructField("other", T.IntegerType())]))


def test_conform_fails_on_values_that_do_not_fit(spark):
    ok = spark.createDataFrame([(1, "abc", 5, 1.005)], "k bigint, s string, n int, p double")
    types = {"s": "varchar(3)", "n": "smallint", "p": "decimal(12,2)"}
    row = conform_types(ok, types).collect()[0]
    assert row["s"] == "abc" and row["n"] == 5 and str(row["p"]) in ("1.01", "1.00")
    too_long = spark.createDataFrame([(1, "abcd", 5, 1.0)], ok.schema)
    with pytest.raises(Exception):
        conform_types(too_long, types).collect()
    overflow = spark.createDataFrame([(1, "a", 40000, 1.0)], ok.schema)
    with pytest.raises(Exception):
        conform_types(overflow, types).collect()
    too_big = spark.createDataFrame([(1, "a", 1, 1e11)], ok.schema)
    with pytest.raises(Exception):
        conform_types(too_big, types).collect()


def test_nulls_stay_null_when_conforming(spark):
    df = spark.createDataFrame([(1, None, None, None)], "k bigint, s string, n int, p double")
    row = conform_types(df, {"s": "varchar(3)", "n": "smallint", "p": "decimal(12,2)"}).collect()[0]
    assert (row["s"], row["n"], row["p"]) == (None, None, None)


def test_stringified_floats_parse_back_exactly(spark):
    import numpy as np
    vectors = [(1, [0.1, -2.5, 3.14159]), (2, []), (3, None)]
    df = spark.createDataFrame(vectors, "id bigint, v array<float>")
    out = {r["id"]: r["v"] for r in stringify_columns(df, ["v"]).collect()}
    assert out[2] == "[]" and out[3] is None
    original = {r["id"]: r["v"] for r in df.collect()}
    parsed = np.array(json.loads(out[1]), dtype=np.float32)
    assert list(parsed) == list(np.array(original[1], dtype=np.float32))


def test_text_becomes_a_decimal_with_all_its_digits(spark):
    from tablesync.operators.columns import conform_types
    rows = spark.createDataFrame([("12345678901234567.89",), ("0.125",), ("-0.125",), (None,)], "v string")
    got = [None if r.v is None else str(r.v) for r in conform_types(rows, {"v": "decimal(19,2)"}).collect()]
    assert got == ["12345678901234567.89", "0.13", "-0.13", None]
