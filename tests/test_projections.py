"""Which landed projection documents are objects, against a strict JSON parser. The documents are made up for the tests."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from gridspark.sources.projections import parse_stats

DOCUMENTS = [
    '{"a":{"b":{"c":1}}}', '{"a":' * 200 + "1" + "}" * 200, '{"a":[1,{"b":[]}],"c":"{x"}', '{"a":1, "a":2}', ' \r\n{"a":null}\t', "{}", '{"a":1.50}',
    '{"a":"\\u00e9 \\" }"}', '{"a":-1e5}',
    '{"a":1}\f', '{"a":1}\x0b', '{"a":1}\xa0', '﻿{"a":1}', "[]", "[{}]", "1", '"x"', "null", "", " ", '{"a":1', '{"a":1}}', '{"a":{"b":1,}}',
    '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1},"e":{"b":2}', '{"a":1}},{"b":{"c":2}', '{"a":1} // x', "{'a':1}", "{a:1}",
    '{"a":01}', '{"a":NaN}', '{"a":tru}', '{"a":"x\ny"}', '{"a":"\\x"}', '{"a":+1}', '{"a":.5}',
]


def is_object(document):
    def refuse(_):
        raise ValueError

    try:
        return isinstance(json.loads(document, parse_constant=refuse), dict) and not re.search("[\f\x0b\xa0]$", document)
    except ValueError:
        return False


def test_one_whole_object_of_any_depth(spark):
    df = spark.createDataFrame([(d,) for d in DOCUMENTS + [None]], "d string")
    found = {r.d: r.s for r in df.select("d", parse_stats(F.col("d")).alias("s")).collect()}
    assert {d for d, s in found.items() if s is not None} == {d for d in DOCUMENTS if is_object(d)}
    assert found['{"a":1, "a":2}'] == {"a": "2"} and found['{"a":1.50}'] == {"a": "1.50"}
    assert found['{"a":[1,{"b":[]}],"c":"{x"}'] == {"a": '[1,{"b":[]}]', "c": "{x"}
