"""Tests URL rules on handwritten cases and model accuracy on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from adtally.llm.urls.model import UrlModel, lexical_features, train_url_model
from adtally.llm.urls.rules import UrlRule
from adtally.llm.urls.verdicts import classify_urls
from tests.llm.support import pages, prose, add_dirty_data

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("allow", "net", "/es/"),
]


def make_labelled_urls(spark, seeds):
    """Generate labelled URLs. Blocked URLs have two of four suspicious traits; allowed URLs have at most one."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        is_blocked = rng.random() < 0.3
        traits = rng.sample(range(4), 2 if is_blocked else rng.randint(0, 1))
        domain = f"{rng.getrandbits(48):x}" if 0 in traits else prose(seed, 1)
        tld = rng.choice(["top", "xyz"] if 1 in traits else ["org", "net", "de"])
        path = prose(-seed, 6 if 2 in traits else rng.randint(0, 3)).replace(" ", "/")
        query = "&".join(
            f"{letter}=x"
            for letter in "abcde"[: 5 if 3 in traits else rng.randint(0, 2)]
        )
        rows.append((f"https://{domain}.{tld}/{path}?{query}", is_blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        add_dirty_data(make_labelled_urls(spark, range(2000))), max_rows=3000
    )


def test_reloaded_model_is_accurate_on_held_out_urls(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    scored = UrlModel.load(spark, str(tmp_path / "model")).score(
        make_labelled_urls(spark, range(5000, 6000)), "blocked"
    )
    assert scored.filter("blocked = (block_score > 0.5)").count() >= 970


def test_lexical_features_match_expected_values(spark):
    df = spark.createDataFrame(
        [("x://a-1.b/c/d?e&f#g?h&i", "aabb", "/c/d")],
        "url string, host string, path string",
    )
    features = df.select(
        *(column.alias(name) for name, column in lexical_features().items())
    ).first()
    assert (
        features.length,
        features.depth,
        features.parameters,
        features.host_entropy,
    ) == (23, 2, 2, 1.0)
    assert features.digit_ratio == pytest.approx(1 / 23)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    expected = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/a://b": ("example.com", "/EN/a://b", "com/", "allow"),
        "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "https://5f3a9c01d7e2.xyz/a/b/c/d/e/f": (
            "5f3a9c01d7e2.xyz",
            "/a/b/c/d/e/f",
            None,
            "block",
        ),
        "http://a.com/"
        + "x" * 200_000: ("a.com", "/" + "x" * 200_000, "com/", "allow"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    verdicts = classify_urls(
        add_dirty_data(pages(spark, [(url, None) for url in expected])), RULES, model
    )
    null_id_row, *actual = verdicts.orderBy("page_id").collect()
    assert [row[1:5] for row in actual] == [
        expected_row for expected_row in expected.values() for _ in range(2)
    ]
    assert null_id_row[:5] == (None, *expected[None])
    assert classify_urls(pages(spark, []), RULES, model).isEmpty()


@pytest.mark.parametrize("label, verdict", [(True, "block"), (None, "allow")])
def test_single_class_or_null_labels_produce_constant_model(spark, label, verdict):
    model = train_url_model(
        make_labelled_urls(spark, range(5)).withColumn(
            "blocked", lit(label).cast("boolean")
        )
    )
    assert (
        classify_urls(pages(spark, [("http://a.org/", None)]), [], model)
        .first()
        .verdict
        == verdict
    )
