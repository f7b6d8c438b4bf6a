"""All addresses are made up for the tests."""

from random import Random

import pytest

from tests.llm.corpus import extra_columns_preserved, random_text, add_extra_columns
from tests.records import row_multiset, frame, values
from tillworks.llm.recipe import URL_RULES
from tillworks.llm.url_filter import (
    UrlModel,
    UrlRule,
    classify_urls,
    label_by_keywords,
    train_url_model,
)

ALLOW_ALL_MODEL = UrlModel([0.0], -1.0)


def make_urls_df(spark, urls):
    return frame(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/fr/" + "é" * 100_000
    expected = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://example.com/de/a://b.org/fr/": (
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        f"://É\n.org{long_path}": ("É\n.org", long_path, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_extra_columns(
        make_urls_df(spark, [*expected, *expected]),
        "host",
        "verdict",
        "ngrams",
        "total",
    )
    rows = classify_urls(
        pages_df, ALLOW_ALL_MODEL, [*URL_RULES, UrlRule("allow", "net", "/")]
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected) and extra_columns_preserved(
        rows, "ngrams", "total"
    )


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = Random(1)

    def make_example():
        host, path = rng.choice(
            [
                ("casino", ""),
                ("pills", ""),
                ("", "freespins"),
                *[("", ""), ("news", "")] * 3,
            ]
        )
        return (
            f"https://{random_text(rng, 1)}{host}.example/{path}{random_text(rng, 1)}",
            host + path not in ("", "news"),
        )

    train_rows, holdout_rows = ([make_example() for _ in range(300)] for _ in range(2))
    edge_cases = [(None, True), ("http://a.example/", None), train_rows[0]]
    model = train_url_model(
        frame(spark, train_rows + edge_cases, "url string, blocked boolean")
    )
    rows = classify_urls(
        frame(spark, holdout_rows, "url string, blocked boolean"), model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.98 * len(
        rows
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, True], "block")]
)
def test_training_with_fewer_than_two_classes(spark, labels, verdict):
    model = train_url_model(
        frame(
            spark,
            [("x://a/", label) for label in labels],
            "url string, blocked boolean",
        )
    )
    assert (
        values(classify_urls(make_urls_df(spark, ["x://b/", None]), model), "verdict")
        == [verdict] * 2
    )
    assert classify_urls(make_urls_df(spark, []), model).collect() == []


def test_keyword_labels_are_capped_and_skewed_host_does_not_exclude_others(spark):
    urls = [f"http://hot.example/{i}" for i in range(99)]
    urls += ["http://alphabet.example/", "http://a.example/Poker-night", None, "casino"]
    labelled_df = label_by_keywords(make_urls_df(spark, urls), per_host=3, per_label=3)
    expected = {
        ("hot.example", False): 2,
        ("alphabet.example", False): 1,
        ("a.example", True): 1,
    }
    assert (
        row_multiset(labelled_df.selectExpr("split(url, '/')[2]", "blocked"))
        == expected
    )
