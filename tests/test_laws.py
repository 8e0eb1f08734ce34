"""Stated laws checked on generated inputs: fingerprints and contact normalisation."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions.sqltext import sql_fingerprint
from tablewright.plans.accounts import normalized_contacts

WORDS = ["select", "from", "where", "and", "or", "in", "join", "on", "group", "by", "sum", "count"]
NAMES = ["fin.payments", "core.accounts", "amount", "status", "t1", "x_2"]


def _statement(rng: random.Random) -> list[tuple[str, str]]:
    """Tokens as (kind, text); literals and numbers are the parts allowed to vary."""
    out = []
    for _ in range(rng.randint(3, 12)):
        kind = rng.choice(["word", "name", "num", "str", "list", "marker"])
        if kind == "word":
            out.append(("word", rng.choice(WORDS)))
        elif kind == "name":
            out.append(("name", rng.choice(NAMES)))
        elif kind == "num":
            out.append(("num", str(rng.randint(0, 99999))))
        elif kind == "str":
            out.append(("str", "'" + rng.choice(["a", "it''s", "--x", "b c"]) + "'"))
        elif kind == "list":
            out.append(("list", "(" + ", ".join(str(rng.randint(0, 9)) for _ in range(rng.randint(1, 6))) + ")"))
        else:
            out.append(("marker", ":" + rng.choice(["day", "status", "p1"])))
    return out


def _render(tokens, rng: random.Random, vary: bool) -> str:
    parts = []
    for kind, text in tokens:
        if vary and kind == "num":
            text = str(rng.randint(0, 99999))
        elif vary and kind == "str":
            text = "'" + rng.choice(["z", "o''k", "q -- r"]) + "'"
        elif vary and kind == "list":
            text = "(" + ",".join(str(rng.randint(0, 9)) for _ in range(rng.randint(1, 9))) + ")"
        elif vary and kind == "marker":
            text = ":" + rng.choice(["other", "d2"])
        if vary and kind in ("word", "name"):
            text = "".join(c.upper() if rng.random() < 0.5 else c for c in text)
        parts.append(text)
    sep = (lambda: rng.choice([" ", "  ", "\t", "\n ", " \n"])) if vary else (lambda: " ")
    body = "".join(p + sep() for p in parts).rstrip()
    if vary and rng.random() < 0.5:
        body = "-- note 'x'\n" + body + " -- trailing"
    if vary and rng.random() < 0.5:
        body += rng.choice([";", " ;", ";\n"])
    return body


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10**6))
def test_fingerprint_ignores_literals_case_spacing_comments(spark, seed):
    rng = random.Random(seed)
    pairs = []
    for _ in range(50):
        tokens = _statement(rng)
        pairs.append((_render(tokens, rng, False), _render(tokens, rng, True)))
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(sql_fingerprint("a").alias("fa"), sql_fingerprint("b").alias("fb"), "a", "b").collect()
    for r in rows:
        assert r.fa == r.fb, (r.a, r.b)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=12), st.text(max_size=12), st.text(max_size=14)), min_size=1, max_size=40))
def test_normalising_twice_changes_nothing(spark, values):
    rows = [(i, "ACC-0000000001", n, e, p) for i, (n, e, p) in enumerate(values)]
    df = spark.createDataFrame(rows, "account_id long, account_ref string, name string, email string, phone string")
    once = normalized_contacts(df)
    again = normalized_contacts(
        once.select(
            "account_id",
            F.col("ref_norm").alias("account_ref"),
            F.col("name_norm").alias("name"),
            F.col("email_norm").alias("email"),
            F.col("phone_digits").alias("phone"),
        )
    )
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_email_case_and_spaces_do_not_matter(spark):
    # Made-up addresses differing only in case and surrounding white space.
    df = spark.createDataFrame(
        [(1, "Ann@Example.COM"), (2, "  ann@example.com\t"), (3, "ANN@EXAMPLE.COM ")],
        "account_id long, email string",
    ).withColumn("account_ref", F.lit("x")).withColumn("name", F.lit("n")).withColumn("phone", F.lit(None).cast("string"))
    assert {r.email_norm for r in normalized_contacts(df).collect()} == {"ann@example.com"}
