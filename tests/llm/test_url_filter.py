import random
import re
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.url_filter import apply_url_rules, create_rules_df
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import uses_python_worker, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb

RULE_SCHEMA = "verdict string, host string, path string"


def count_url_verdicts(spark, urls, rules, **options):
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string")
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "digest", "host_end"),
        rules,
        **options,
    )
    assert not uses_python_worker(verdicts_df)
    return Counter(
        map(
            tuple,
            verdicts_df.select("url", "host", "path", "rule", "verdict").collect(),
        )
    )


def brute_force_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


def test_handles_url_edge_cases(spark):
    # These URLs are synthetic test data.
    deep_host = "a." * 50_000 + "net"
    deep_path = "/es" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        (
            "x://É.EXAMPLE.com/en/a#b",
            "É.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://a.org/x://a.net/es/", "a.org", "/x://a.net/es/", None, "allow"),
        *[("://net/fr/\n?", "net", "/fr/\n", "net/fr/", "block")] * 2,
        (f"x://{deep_host}{deep_path}", deep_host, deep_path, "net/es/", "block"),
    ]
    rules = create_rules_df(spark, queries.URL_RULES)
    assert count_url_verdicts(spark, [case[0] for case in cases], rules) == Counter(
        cases
    )
    assert not count_url_verdicts(spark, [], rules)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_brute_force_with_prefix_collisions_and_overlapping_rules(
    spark, prefix_bytes
):
    rng = random.Random(18)

    def random_host():
        return ".".join(rng.choices(["a", "b", "c", "ab", "d"], k=rng.randint(1, 4)))

    def random_path():
        return ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(500)
    ]
    urls = [
        f"https://{random_host()}{rng.choice(['', '.e'])}{random_path()}"
        for _ in range(600)
    ]
    options = {"default": "block", "prefix_bytes": prefix_bytes}
    actual = count_url_verdicts(
        spark, urls, create_local_df(spark, rules, RULE_SCHEMA), **options
    )
    assert actual == Counter(brute_force_verdict(url, rules) for url in urls)


def test_malformed_rules_match_no_urls(spark):
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "com", "/"),
        ("block", "co", "m/"),
    ]
    for rules_df in (
        create_local_df(spark, rules, RULE_SCHEMA),
        create_rules_df(spark, []),
    ):
        assert {
            row[3:] for row in count_url_verdicts(spark, [None, "x://a.com/"], rules_df)
        } == {(None, "allow")}


def test_query_matches_reference_sql(spark, small_data):
    expected = connect_duckdb(small_data).sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(queries.url_verdicts(spark, small_data), expected)
