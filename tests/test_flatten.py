import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import types as T

from tidelake.operators.nested import explode_array, flatten, flatten_struct, flattened_names


def test_breadth_first_order(spark):
    df = spark.createDataFrame([Row(a=Row(b=Row(c=1), d=2), e=3)], "a struct<b: struct<c: int>, d: int>, e int")
    out = flatten(df)
    assert out.columns == ["e", "a_d", "a_b_c"]
    assert tuple(out.first()) == (3, 2, 1)


def test_arrays_keep_one_row_when_empty(spark):
    schema = "id int, items array<struct<t: string>>"
    df = spark.createDataFrame([(1, None), (2, []), (3, [("x",), ("y",), ("z",)]), (4, [None])], schema)
    out = flatten(df)
    assert out.columns == ["id", "items_t"]
    counts = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 3, 4: 1}


def test_sibling_arrays_multiply(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"])], "id int, x array<int>, y array<string>")
    assert flatten(df).count() == 6


def test_collision_raises(spark):
    df = spark.createDataFrame([(Row(b=1), 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError):
        flatten(df)
    with pytest.raises(ValueError):
        flatten_struct(df, "a")


def test_dotted_and_hyphenated_names(spark):
    df = spark.createDataFrame([(Row(**{"x-y": 1}), 2)], "`a.b` struct<`x-y`: int>, c int")
    out = flatten(df)
    assert out.columns == ["c", "a.b_x-y"]
    assert tuple(out.first()) == (2, 1)


def test_explode_array_in_place(spark):
    df = spark.createDataFrame([(1, [7, 8], "z")], "a int, b array<int>, c string")
    out = explode_array(df, "b")
    assert out.columns == ["a", "b", "c"] and out.count() == 2


leaf = st.sampled_from([T.IntegerType(), T.StringType()])


def _types(depth):
    if depth == 0:
        return leaf
    sub = _types(depth - 1)
    return st.one_of(
        leaf,
        st.lists(sub, min_size=1, max_size=3).map(lambda ts: T.StructType([T.StructField(f"f{i}", t) for i, t in enumerate(ts)])),
        sub.map(lambda t: T.ArrayType(t)),
    )


schemas = st.lists(_types(3), min_size=1, max_size=4).map(
    lambda ts: T.StructType([T.StructField(f"c{i}", t) for i, t in enumerate(ts)])
)


def _value(dtype, rnd):
    if isinstance(dtype, T.StructType):
        return tuple(_value(f.dataType, rnd) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return [_value(dtype.elementType, rnd) for _ in range(rnd.randint(0, 2))] if rnd.random() < 0.8 else None
    return 1 if isinstance(dtype, T.IntegerType) else "s"


def _expected_rows(dtype, value):
    if isinstance(dtype, T.StructType):
        total = 1
        for f, v in zip(dtype.fields, value if value is not None else [None] * len(dtype.fields)):
            total *= _expected_rows(f.dataType, v)
        return total
    if isinstance(dtype, T.ArrayType):
        if not value:
            return 1
        return sum(_expected_rows(dtype.elementType, v) for v in value)
    return 1


@settings(max_examples=15, deadline=None)
@given(schemas, st.integers(0, 1000))
def test_flatten_random_schemas(spark, schema, seed):
    import random

    rnd = random.Random(seed)
    row = tuple(_value(f.dataType, rnd) for f in schema.fields)
    df = spark.createDataFrame([row], schema)
    out = flatten(df)
    assert not any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in out.schema.fields)
    assert out.columns == flattened_names(schema)
    assert out.count() == _expected_rows(schema, row)
