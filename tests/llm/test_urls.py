"""Test URL parsing, rule matching and model accuracy on held-out hosts. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraudsieve.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    load_url_model,
    save_url_model,
    train_url_model,
)
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "a.test", "/"),
    UrlRule(BLOCK, "test", "/xy"),
)


def labelled_rows(seeds: range) -> list[tuple]:
    """Generate labelled URLs, a third of which are blocked because of a keyword in the host or path."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        parts = generate_text(seed, 4).split()
        if blocked := seed % 3 == 0:
            parts[rng.choice([1, 2])] = rng.choice(["casino", "pills", "jackpot"])
        rows.append(
            (f"https://{parts[0]}-{parts[1]}.example/{parts[2]}/{parts[3]}", blocked)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled_rows(range(600))
    return train_url_model(
        create_small_df(
            spark,
            [*rows, *rows[:9], (None, True), ("http://x.example/", None)],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_held_out_urls_accurately_without_python_udfs_or_shuffle(
    spark, model
):
    classified = classify_urls(
        create_small_df(spark, labelled_rows(range(1000, 1600)), LABELLED_SCHEMA), model
    )
    assert (
        classified.select(
            F.avg(((F.col("verdict") == BLOCK) == F.col("blocked")).cast("int"))
        ).first()[0]
        >= 0.97
    )
    assert_native(classified)
    assert "Exchange" not in classified._jdf.queryExecution().executedPlan().toString()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "https://M.Example.NET/en/casino?x=/de/#y": (
            "m.example.net",
            "/en/casino",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://a.test/xyz": ("a.test", "/xyz", "test/xy", BLOCK),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "x://É.Example/a\nb://c#d": ("É.example", "/a\nb://c", None),
        "http://h/" + "long/" * 20_000: ("h", "/" + "long/" * 20_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = with_conflicting_columns(
        create_small_df(spark, zip([*cases, ""]), "url string")
    )
    pages = pages.selectExpr(
        "*", "1 AS host", "2 AS Rule", "3 AS verdict", "4 AS block_probability"
    )
    rows = classify_urls(pages, model, RULES).collect()
    assert len(rows) == len(cases) + 1
    for row in rows:
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert (row.host, row.path, row.rule, row.verdict) == (
            *cases[row.url],
            model_verdict,
        )[:4]
    assert_conflicting_columns_preserved(rows)
    assert classify_urls(pages.limit(0), model, RULES).collect() == []


def test_model_save_load_round_trip_is_exact(spark, model, tmp_path):
    save_url_model(spark, model, str(tmp_path / "urls.json"))
    assert load_url_model(spark, str(tmp_path / "urls.json")) == model


def test_model_trained_on_empty_input_allows_all_urls(spark):
    empty_model = train_url_model(create_small_df(spark, [], LABELLED_SCHEMA))
    classified = classify_urls(
        create_small_df(spark, labelled_rows(range(3)), LABELLED_SCHEMA), empty_model
    )
    assert classified.select("verdict", "block_probability").distinct().collect() == [
        (ALLOW, 0.5)
    ]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="not deny"):
        UrlRule("deny", "example.org")
