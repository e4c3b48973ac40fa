"""Test the Column expressions against Python's built-in string and JSON functions."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from codeloom.functions import identity, paths, text
from codeloom.schemas import struct
from tests.support import brute_force
from tests.support.tables import collect_tuples


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_tuples(df, "n", function(F.col("value")).alias("result"))
        )
    ]


def random_texts(alphabet, count=3000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_whitespace_and_line_ending_handling_matches_python(spark):
    whitespace = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ]
    texts = random_texts(
        [
            *whitespace,
            *"aaaaé\n\n\r  ",
            "\N{ZERO WIDTH SPACE}",
            "\N{ZERO WIDTH NO-BREAK SPACE}",
        ]
    )
    assert evaluate(spark, text.normalize_text, texts) == list(
        map(brute_force.tidy, texts)
    )
    assert evaluate(spark, text.line_count, texts) == [
        max(len(value.splitlines()), 1) for value in texts
    ]


def test_normalize_text_handles_long_whitespace_runs_in_linear_time(spark):
    line = "a" + " " * 1_000_000 + "b"
    start_time = time.monotonic()
    assert evaluate(spark, text.normalize_text, [f"{line} \n" + "\n" * 1_000_000]) == [
        line
    ]
    assert time.monotonic() - start_time < 30


def test_invalid_byte_replacement_matches_python(spark):
    contents = [
        value.encode("latin-1")
        for value in random_texts("a\r\n\x80\xbf\xc2\xe0\xed\xa0\xf0\xf4\x90\xff")
    ]
    assert evaluate(spark, text.decode_source, contents, "binary") == list(
        map(brute_force.decode, contents)
    )


def test_stable_hash_terminates_each_part_with_nul(spark):
    hashes = evaluate(
        spark, lambda part: identity.stable_hash(lit("a"), part), ["b", None]
    )
    assert hashes == [
        "5b4085401e259f3918fb1701d3d9399c2c8cce73",
        brute_force.digest("a", "None"),
    ]


def test_json_string_escaping_matches_python(spark):
    texts = random_texts('u0%+ ~"\\/\b\f\n\r\t\0\x1f\x7f\x85é€𝄞\U0010ffff')
    actual = evaluate(
        spark,
        lambda col: identity.canonical_json({"b": col, "c": lit(None), "a": lit("")}),
        texts,
    )
    assert actual == [json.dumps({"a": "", "b": value}) for value in texts]


def test_derives_module_names_and_parent_folders_from_path(spark):
    cases = {
        "a/__init__.py": ("a.__init__", "a", ["", "a/"]),
        "src/a/b.py": ("src.a.b", "a.b", ["", "src/", "src/a/"]),
        "src.py": ("src", "src", [""]),
        "a/src/x__init__.py": (
            "a.src.x__init__",
            "a.src.x__init__",
            ["", "a/", "a/src/"],
        ),
        "v1.py/𝄞.py.py": ("v1.py.𝄞.py", "v1.py.𝄞.py", ["", "v1.py/"]),
        "/a//b.py": (".a..b", "a.b", ["", "/", "/a/", "/a//"]),
    }
    functions = [paths.module_name, paths.importable_name, paths.enclosing_folders]
    assert list(
        zip(*(evaluate(spark, function, cases) for function in functions))
    ) == list(cases.values())
