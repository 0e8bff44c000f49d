"""Category codes joined by broadcast or by shuffle, and sparse one-hot vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array

from modelrank.operators import features
from modelrank.operators.joins import broadcast_if_small


def test_codes_do_not_depend_on_the_kind_of_join(spark, monkeypatch):
    rows = [(i, [None, "b", "a", "c"][i % 4], None if i % 2 else f"v{i % 6}") for i in range(60)]
    df = spark.createDataFrame(rows, "id int, kind string, other string")
    small = sorted(map(tuple, features.encode_categoricals(df).collect()), key=repr)
    monkeypatch.setattr(features, "broadcast_if_small", lambda codes: broadcast_if_small(codes, most_bytes=0))
    large = sorted(map(tuple, features.encode_categoricals(df).collect()), key=repr)
    codes = {None: None, "a": 0.0, "b": 1.0, "c": 2.0, "v0": 0.0, "v2": 1.0, "v4": 2.0}
    assert small == large == sorted(((i, codes[a], codes[b]) for i, a, b in rows), key=repr)


def test_sparse_one_hot_equals_columns(spark):
    df = spark.createDataFrame([(0, "b"), (1, None), (2, "a"), (3, "c"), (4, "b")], "id int, kind string")
    vectors = {r.id: r.v for r in features.one_hot_vectors(df, "kind").select("id", vector_to_array("one_hot").alias("v")).collect()}
    assert vectors == {r.id: [r.a, r.b, r.c] for r in features.one_hot(df, "kind").collect()}
    assert features.one_hot_vectors(df.where("id = 1"), "kind").first().one_hot.size == 0


def test_sparse_one_hot_of_many_values(spark):
    df = spark.range(100_000).selectExpr("cast(id as string) as name")
    row = features.one_hot_vectors(df, "name").where("name = '99999'").first()
    assert (row.one_hot.size, row.one_hot.indices.tolist()) == (100_000, [99_999])
