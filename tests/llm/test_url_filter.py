"""All addresses here are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstream.llm.url_filter import (
    UrlRule,
    classify_urls,
    extract_lexical_features,
    train_url_model,
)
from tests.llm.corpus import assert_extra_columns_unchanged, table

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random host, a suspicious TLD or many query parameters."""
    rng = random.Random(seed)
    for _ in range(count):
        block_reason = rng.choice(["host", "suffix", "parameters", None, None, None])
        name = (
            f"{rng.getrandbits(48):x}"
            if block_reason == "host"
            else rng.choice(["news", "libraryonline", "shop24"])
        )
        path = "/".join(
            rng.choices(["en", "2024", "about", "story"], k=rng.randint(0, 4))
        )
        query = "&".join(
            f"p{n}=1"
            for n in range(
                rng.randint(5, 8) if block_reason == "parameters" else rng.randint(0, 2)
            )
        )
        yield f"https://{name}.{'invalid' if block_reason == 'suffix' else 'example'}/{path}?{query}", block_reason is not None


def test_extracts_lexical_features(spark):
    features = (
        spark.range(1)
        .select(extract_lexical_features(F.lit("x://a-1.b/c/d/?e=2&f#g")))
        .first()[0]
    )
    del features[8]
    assert features == pytest.approx([22, 5, 5, 6, 2, 2, 2 / 22, 1 / 5, 2.321928, 2, 1])


def test_model_is_accurate_on_held_out_urls_without_shuffles_or_python_udfs(spark):
    model = train_url_model(
        table(spark, generate_labelled_urls(1, 3000), LABELLED_URL_SCHEMA),
        max_examples=1500,
    )
    classified_df = classify_urls(
        table(spark, generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA), model
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 490
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "example.org", "/es/"),
        UrlRule("allow", "example.org", "/es/"),
    ]
    long_path = "/" + "é" * 200_000
    expected = [
        (
            "http://M.Example.ORG/es/1?a#b",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "a://Ä.test/x\ny://example.org/es/",
            "Ä.test",
            "/x\ny://example.org/es/",
            None,
            "allow",
        ),
        (f"://org{long_path}", "org", long_path, "org/", "allow"),
        *[(url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)],
    ]
    model = train_url_model(
        table(spark, [(None, True), ("http://a.example", None)], LABELLED_URL_SCHEMA)
    )
    pages = table(
        spark, [(url, "stale") for url, *_ in expected], "url string, host string"
    )
    rows = classify_urls(pages, model, rules).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == expected
    assert_extra_columns_unchanged(rows)
    assert classify_urls(pages.limit(0), model).collect() == []


def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_host_path(label_count_range, n_path_chars):
        return ".".join(
            rng.choices("abc", k=rng.randint(*label_count_range))
        ), "/" + "".join(rng.choices("xyé", k=n_path_chars))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path((1, 3), rng.randint(1, 4)))
        for _ in range(150)
    ]
    host_paths = [generate_host_path((1, 5), rng.randint(0, 6)) for _ in range(400)] + [
        ("a." * 20_000 + "d", "/" + "x" * 100_000)
    ]

    def match_longest_rule(host, path):
        matching_rules = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in [*rules, ("block", "d", "/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matching_rules, default=(0, "allow", None))[1:]

    rules_with_nulls = [("block", "d", None), (None, "a", "/"), ("block", None, "/")]
    rules_df = table(
        spark, rules * 2 + rules_with_nulls, "verdict string, host string, path string"
    )
    pages = table(
        spark,
        [(f"http://{host}{path}",) for host, path in host_paths] + [(None,)],
        "url string",
    )
    model = train_url_model(table(spark, [], LABELLED_URL_SCHEMA))
    rows = classify_urls(pages, model, rules_df).collect()
    expected = [
        (*host_path, *match_longest_rule(*host_path))
        for host_path in [*host_paths, ("", "")]
    ]
    assert Counter(
        (row.host, row.path, row.verdict, row.rule) for row in rows
    ) == Counter(expected)
    assert_extra_columns_unchanged(rows)
    assert {
        row.rule
        for row in classify_urls(pages, model, rules_df.limit(0))
        .select("rule")
        .collect()
    } == {None}
