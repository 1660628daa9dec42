import random

import pytest

from shelfline.llm.url_filter import classify_urls
from shelfline.session import literal_frame
from tests.llm.support import assert_columns_unchanged, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.test", "/en/1", "block"),
        ("a.tie", "/", "allow"),
        ("tie", "/ab", "block"),
        ("both", None, "allow"),
        ("both", "", "block"),
        (None, "/", "block"),
        ("open", "/", None),
    ]
    long_path = "/en/1" + "x" * 100_000
    expected = [
        (
            "HTTP://W.Shop.Test/en/17?q=/de/#f",
            "w.shop.test",
            "/en/17",
            "shop.test/en/1",
            "block",
        ),
        ("http://workshop.test/en/17", "workshop.test", "/en/17", "test/", "allow"),
        ("http://shop.test/EN/17", "shop.test", "/EN/17", "test/", "allow"),
        ("http://shop.test?next=http://b.test/", "shop.test", "", None, "review"),
        ("http://shop.test:80/en/1", "shop.test:80", "/en/1", None, "review"),
        ("x://É.test/a\nb#c", "É.test", "/a\nb", "test/", "allow"),
        ("://a.tie/ab", "a.tie", "/ab", "a.tie/", "allow"),
        ("x://both", "both", "", "both", "block"),
        ("file:///etc", "", "/etc", None, "review"),
        (
            f"x://shop.test{long_path}",
            "shop.test",
            long_path,
            "shop.test/en/1",
            "block",
        ),
        *[(url, "", "", None, "review") for url in ("shop.test/en/1", "", None, None)],
    ]
    pages_df = literal_frame(spark, [row[:1] for row in expected], "url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "_site", "_winner", "digest"
    )
    classified_df = classify_urls(
        pages_df, literal_frame(spark, rules, RULES_SCHEMA), default="review"
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        expected,
    )
    assert_columns_unchanged(classified_df.collect(), "_site", "_winner", "digest")
    assert "Python" not in get_physical_plan(classified_df)


@pytest.mark.parametrize(("session", "prefix_digits"), [("spark", 1), ("at_scale", 8)])
def test_verdicts_match_brute_force_with_prefix_collisions_and_host_skew(
    request, session, prefix_digits
):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        generate_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(60)
    }
    url_parts = [generate_host_and_path(5, 6) for _ in range(600)] + [
        ("b.a", "/xy")
    ] * 300

    def brute_force_classify(host: str, path: str) -> tuple:
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            f"x://{host}{path}",
            host,
            path,
            best_rule and "".join(best_rule),
            rules.get(best_rule, "allow"),
        )

    expected = [brute_force_classify(*parts) for parts in url_parts]
    pages_df = literal_frame(spark, [row[:1] for row in expected], "url string")
    rules_df = literal_frame(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    assert_same_rows(
        classify_urls(pages_df, rules_df, prefix_digits=prefix_digits).collect(),
        expected,
    )


def test_returns_default_verdict_when_there_are_no_rules(spark):
    pages_df = literal_frame(spark, [("x://a.test/b",)], "url string")
    assert classify_urls(pages_df, literal_frame(spark, [], RULES_SCHEMA)).first()[
        -2:
    ] == (None, "allow")
