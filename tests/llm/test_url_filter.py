import random

import pyarrow as pa
import pytest

from tests.llm.support import run_expected_sql, table
from tests.support import assert_same_rows, physical_plan, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.url_filter import apply_url_rules


def run_url_filter(spark, pages, rules=queries.URL_RULES, **options):
    return apply_url_rules(
        table(spark, pages, page_id=pa.int64(), url=pa.string()),
        table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string()),
        **options,
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 9000 + "net"
    long_path = "/b" * 9000
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://É.net?to=http://org/fr/": ("É.net", "", None, "allow"),
        "x://org/fr/\nmore": ("org", "/fr/\nmore", "org/fr/", "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://magnet/": ("magnet", "/", None, "allow"),
        f"://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [(n, *result) for n, result in enumerate(cases.values())]
    assert to_sorted_tuples(run_url_filter(spark, [*enumerate(cases)] * 2)) == expected


def test_prefix_collisions_and_host_skew_do_not_affect_results(spark, as_if_huge):
    rng = random.Random(0)

    def make_host_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(*make_host_path(), rng.choice(["allow", "block"])) for _ in range(400)]
    host_paths = [make_host_path() for _ in range(300)] + [("a.b", "/x")] * 200
    expected = []
    for n, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((n, host, path, rule, verdict))
    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)]
    assert (
        to_sorted_tuples(
            run_url_filter(spark, pages, rules, default="block", prefix_bytes=1)
        )
        == expected
    )


def test_empty_tables_and_incomplete_rules(spark):
    pages = [(None, "http://a.net")]
    incomplete_rules = [
        (None, "/", "allow"),
        ("a.net", "", None),
        ("NET", None, "block"),
    ]
    assert run_url_filter(spark, []).collect() == []
    assert to_sorted_tuples(run_url_filter(spark, pages, [])) == [
        (None, "a.net", "", None, "allow")
    ]
    assert to_sorted_tuples(run_url_filter(spark, pages, incomplete_rules)) == [
        (None, "a.net", "", "net", "block")
    ]
    with pytest.raises(ValueError, match="longer"):
        run_url_filter(spark, pages, [("net", "/" * 5000, "block")])


def test_query_matches_reference_sql_without_python_udfs(spark):
    verdicts = queries.url_verdicts(spark, sample_dir("sf0.01"))
    assert_same_rows(verdicts, run_expected_sql("url_verdicts", "pages"))
    assert not any(
        node in physical_plan(verdicts) for node in ("Python", "NestedLoop", "html")
    )
