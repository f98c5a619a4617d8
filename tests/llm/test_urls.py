"""Tests for URL filtering. All hosts and rules are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from quayside.llm.cascade import build_cascade, digests_to_pairs, key_digest
from quayside.llm.urls import apply_url_rules
from tests.llm.support import (
    assert_passed_through,
    executed_plan,
    create_df,
    with_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("rules_per_cascade", [1000, 25])
def test_verdicts_match_brute_force(spark, rules_per_cascade):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host_labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path_segments = rng.choices(["/", "/x", "/é"], k=rng.randint(0, 3))
        return ".".join(host_labels), "".join(path_segments)

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(40)
    ] + [("allow", "tie", ""), ("block", "tie", "")]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "a", "/x"),
        ("block", "a", "b/"),
    ]
    urls = [
        "http://" + "".join(random_host_and_path()) + rng.choice(["", "?q=/x", "#/x"])
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "HTTP://A.B/X",
        "x://É.a/",
        "a?u=http://b/x",
        "x://a/://b/",
        "x://a:80/",
        "x://a./",
    ]
    urls += ["x://tie", "x://a\n/x\n", f"x://{'a.' * 50_000}b{'/x' * 50_000}"]

    pages_df = create_df(spark, [(url,) for url in urls], "url string")
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, rules + invalid_rules, RULE_SCHEMA),
        rules_per_cascade=rules_per_cascade,
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        (brute_force(url, rules) for url in urls), key=repr
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(100_000).select(
        "id", key_digest(col("id").cast("string")).alias("digest")
    )
    cascade = build_cascade(
        universe_df.filter("id % 50 = 0").drop("id"), universe_df.drop("id"), 100_000
    )
    table = universe_df.toArrow()
    digests = digests_to_pairs(table["digest"].combine_chunks())
    is_member = table["id"].to_numpy() % 50 == 0
    assert np.array_equal(cascade.contains(digests), is_member)
    assert cascade.levels[0].accepts(digests).sum() > is_member.sum()
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * is_member.sum()


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, [("x://A.b/c",)], "url string"), "_match", "Host", "verdict"
    )
    rules_df = create_df(spark, [("block", "B", None)], RULE_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df)
    assert result_df.first()[-4:] == ("a.b", "/c", "b", "block")
    assert_passed_through(result_df, "_match")
    assert not re.search("Exchange|Join", executed_plan(result_df))
    assert apply_url_rules(
        pages_df, create_df(spark, [], RULE_SCHEMA), default="block"
    ).first()[-2:] == (None, "block")
    assert apply_url_rules(create_df(spark, [], "url string"), rules_df).collect() == []
