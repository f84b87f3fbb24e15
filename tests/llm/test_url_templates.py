import random
import re

import pytest
from pyspark.sql.functions import col

from docketry.llm import queries
from docketry.llm.url_templates import Rule, TemplateTree, classify_urls
from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, plan_of

# All URLs in these tests are synthetic.
PAGES_SCHEMA = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "z" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://other.net?next=/en/", "other.net", "", None, "allow"),
        ("x://net/a://b/", "net", "/a://b/", "net/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        ("http://planet/\n", "planet", "/\n", None, "allow"),
        (f"://{long_path}", "", long_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    pages = table(spark, [(row[0], None) for row in expected], PAGES_SCHEMA)
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host", "shape"), queries.URL_RULES
    )
    actual = classified_df.where("shape = 'mine'").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(actual, expected)


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    def make_branch_rows(path_pattern: str, num_blocked: int, num_allowed: int):
        labels = [True] * num_blocked + [False] * num_allowed + [None]
        return [
            (f"http://shop.test{path_pattern.format(n)}", is_bad)
            for n, is_bad in enumerate(labels)
        ]

    rows = make_branch_rows("/casino/{}.html", 3, 0) + make_branch_rows(
        "/poker/{}.html", 3, 0
    )
    rows += make_branch_rows("/slots/{}.html", 3, 0) + make_branch_rows(
        "/news/{}/a/b/c", 0, 30
    )
    rows += make_branch_rows("/forum/550e8400-e29b-41d4-a716-44665544000{}", 4, 4)
    rows += make_branch_rows("/about/{}", 0, 0) * 3
    rows += [(f"http://shop.test/poker/{slug}", True) for slug in "abcdefghij"]
    rows += [
        ("http://shop.test/poker/unseen-slug", None),
        ("http://else.test/poker/1.html", None),
    ]
    rows += [("http://shop.test/slots/ok", None)]
    rules = [Rule("allow", "shop.test", "/slots/ok")]
    tree = TemplateTree(depth=2, block_from=0.75)
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), rules, tree, col("bad")
    ).where("bad IS NULL")
    actual = {
        (row.host, row.template, row.verdict): row.purity
        for row in classified_df.collect()
    }
    assert set(actual) == {
        ("shop.test", "/{casino..slots}/*.html", "block"),
        ("shop.test", "/{casino..slots}/*", "block"),
        ("shop.test", "/{casino..slots}/*", "allow"),
        ("shop.test", "/news/*/**", "allow"),
        ("shop.test", "/forum/*", "allow"),
        ("shop.test", "/about/*", "allow"),
        ("else.test", "/*/*", "allow"),
    }
    # None of the three merged branches has enough labels to be blocked on its own.
    prior = 23 / (len(rows) - 1)
    purity = actual["shop.test", "/{casino..slots}/*.html", "block"]
    assert purity == pytest.approx((9 + 2 * prior) / 11)
    assert (3 + 2 * prior) / 5 < tree.block_from


@pytest.mark.parametrize(
    "stem", ["/a/b/c/d/e/f", "/x" * 2_000], ids=["deep", "very deep"]
)
def test_distinguishes_branches_at_any_depth(spark, stem):
    rows = [
        (f"http://shop.test{stem}/{name}/{i}", is_bad if i else None)
        for name, is_bad in [("casino", True), ("news", False)]
        for i in range(11)
    ]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), [], is_bad=col("bad")
    ).where("bad IS NULL")
    assert_same_rows(
        classified_df.select("template", "verdict"),
        [(f"{stem}/casino/**", "block"), (f"{stem}/news/**", "allow")],
    )


def test_collapsing_path_suffixes_preserves_verdicts(spark):
    rng, rows = random.Random(0), []
    for _ in range(1_500):
        host = rng.randrange(12)
        path = rng.choices("pqrs", [12, 4, 1, 1], k=rng.randrange(6))
        is_bad = "q" in path[1:] or rng.random() < (host - 4) / 6
        rows.append(
            (f"http://h{host}.test/{'/'.join(path)}", rng.choice([is_bad] * 5 + [None]))
        )
    collapsed_df, full_depth_df = (
        classify_urls(
            table(spark, rows, PAGES_SCHEMA), [], TemplateTree(depth=depth), col("bad")
        )
        for depth in (1, 5)
    )
    assert not collapsed_df.where(col("template").endswith("**")).isEmpty()
    assert_same_rows(
        collapsed_df.select("url", "verdict"), full_depth_df.select("url", "verdict")
    )


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), []).count() == 0


def test_url_verdicts_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", plan_of(result))
    rule_matches = result.select("page_id", "host", "path", "rule")
    assert_same_rows(
        rule_matches, run_corpus_sql(queries.URL_RULE_MATCHES_SQL, sample_dir)
    )


def test_url_verdicts_uses_template_page_content_when_no_rule_matches(spark, tmp_path):
    # The page content is synthetic.
    gambling_html = "<p>Play at our <b>CASINO</b>"
    benign_html = (
        '<script>poker()</script><!-- a > casino --><p class="bets">Two alphabets</p>'
    )
    pages = [(f"http://a.test/play/{n}", gambling_html, "block") for n in range(12)]
    pages += [(f"http://a.test/news/{n}", benign_html, "allow") for n in range(12)]
    pages += [
        ("http://a.test/play/99", html, "block") for html in (None, "", "<p> </p>")
    ]
    pages += [
        (url, gambling_html, "allow")
        for url in ("http://a.test/news/99", "http://a.org/fr/1")
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]
    pages_df = table(spark, rows, queries.CORPUS_SCHEMAS["pages"])
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert_same_rows(
        actual, [(page_id, page[-1]) for page_id, page in enumerate(pages)]
    )
