import glob
import html
import os
import tempfile

from pyspark.sql import functions as F

from quayside.functions import arrays
from quayside.functions import json as jsonf


def test_array_helpers(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],), ([],), (None,)], "a array<int>")
    got = df.select(arrays.length("a").alias("n"), arrays.element("a", 2).alias("e2"), arrays.element("a", 9).alias("e9"),
                    arrays.last_element("a").alias("last"), arrays.slice_inclusive("a", 0, 2).alias("s"),
                    arrays.slice_inclusive("a", 3, 2).alias("empty"),
                    arrays.concat_arrays("a", F.array(F.lit(9))).alias("c")).collect()
    assert tuple(got[0]) == (4, 2, None, 4, [1, 2], [], [1, 2, 3, 4, 9])
    assert tuple(got[1]) == (0, None, None, None, [], [], [9])
    assert got[2]["n"] is None and got[2]["c"] is None
    assert df.select(arrays.explode_rows("a")).count() == 4


def test_json_helpers(spark):
    # made-up JSON texts for the test, one of them single-quoted
    df = spark.createDataFrame([('{"a": {"b": [1, "x"]}, "c": "t"}',), ("{'a': {'b': [2]}, 'c': 'u'}",), ("oops",)], "j string")
    got = df.select(jsonf.json_path_text("j", "$.a.b[0]").alias("t"), jsonf.json_path_json("j", "$.c").alias("js"),
                    jsonf.parse_json("j", "c string", loose=True)["c"].alias("loose")).collect()
    assert [r["t"] for r in got] == ["1", "2", None]
    assert got[0]["js"] == '"t"' and got[2]["js"] is None
    assert [r["loose"] for r in got] == ["t", "u", None]
    schema = jsonf.infer_json_schema(df.limit(1), "j", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/j")
    assert schema.simpleString() == "struct<a:struct<b:array<string>>,c:string>"
