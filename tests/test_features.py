"""Indicator vectors, assembled widths and scaling on made-up rows."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabrisk.operators import features
from tabrisk.plans import patient_reports


def test_one_slot_for_each_level_and_zeros_for_others(spark):
    schema = "id int, a string"
    seen = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], schema)
    model = Pipeline(stages=features.index_stages(["a"])).fit(seen)
    new = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "unseen")], schema)
    rows = model.transform(new).select("id", vector_to_array("a_vec").alias("v")).collect()
    assert {r["id"]: r["v"] for r in rows} == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_assembled_vector_has_all_levels_and_five_numbers(spark, tiny):
    levels = patient_reports.one_hot_encode(spark, tiny).groupBy("column_name").agg(
        F.max(F.size("vector")).alias("n"), F.min(F.size("vector")).alias("least")).collect()
    assert all(r["n"] == r["least"] for r in levels)
    widths = patient_reports.assemble_feature_vectors(spark, tiny).select(F.size("features")).distinct().collect()
    assert [r[0] for r in widths] == [sum(r["n"] for r in levels) + 5]


def test_codes_come_from_the_lookup(spark):
    codes = spark.createDataFrame([("a", "x", 2), ("a", "y", 0), ("b", "x", 1)],
                                  "column_name string, level string, code int")
    df = spark.createDataFrame([(1, "x", "x"), (2, "y", "y"), (3, None, "x")], "id int, a string, b string")
    got = features.map_categories(df, codes, ["a", "b"])
    assert got.columns == ["id", "a", "b"]
    assert sorted(got.collect()) == [(1, 2, 1), (2, 0, None), (3, None, 1)]
