import random
import re

import pytest
from pyspark.sql.functions import lit

from dockwind.llm.queries import URL_RULES, url_verdicts
from dockwind.llm.url_filter import Rule, Vocabulary, drop_blocked_pages, classify_urls
from tests.builders import create_df
from tests.compare import sort_nulls_first, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import get_executed_plan

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/casino?x",
        "a.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?q=/en/", "example.net", "", None, "allow"),
    ("http://planet/#x", "planet", "/", None, "allow"),
    ("https://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("x://ÉX.org/fr/?u=y://z.net/", "Éx.org", "/fr/", "org/fr/", "allow"),
    ("http://casino24.test/", "casino24.test", "/", None, "block"),
    ("http://a.test/%43asino", "a.test", "/%43asino", None, "block"),
    ("http://essex.test/specialist", "essex.test", "/specialist", None, "allow"),
    ("http://free.test/free-free", "free.test", "/free-free", None, "allow"),
    ("http://free.test/poker", "free.test", "/poker", None, "block"),
    ("http://win.test/bonus", "win.test", "/bonus", None, "allow"),
    ("http://win.test/bonus/prize", "win.test", "/bonus/prize", None, "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://a.test/" + "x" * 500_000, "a.test", "/" + "x" * 500_000, None, "allow"),
    ("%ff%", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_and_terms_match_on_word_boundaries(spark):
    pages = create_df(spark, "url string", [case[:1] for case in CASES])
    pages = pages.withColumns({"host": lit(1), "terms": lit(2), "best": lit(3)})
    classified_df = classify_urls(pages, URL_RULES)
    assert collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_nulls_first(CASES)
    assert collect_sorted_tuples(
        drop_blocked_pages(pages, URL_RULES)
    ) == sort_nulls_first((case[0], 1, 2, 3) for case in CASES if case[-1] == "allow")


def test_term_matching_agrees_with_per_term_regex(spark):
    vocabulary = Vocabulary(
        frozenset({"abab"}), {"a": 0.25, "ab": 0.5, "b-a": 0.5, "ba": 0.75}
    )
    rng = random.Random(2)
    urls = [("".join(rng.choices("aabb-/1é", k=14)),) for _ in range(1500)]
    for row in collect_dicts(
        classify_urls(create_df(spark, "url string", urls), vocabulary=vocabulary)
    ):
        strict_terms, soft_terms = (
            sorted(
                t for t in terms if re.search(rf"(?<![abé]){t}(?![abé])", row["url"])
            )
            for terms in (vocabulary.strict, vocabulary.soft)
        )
        assert (row["strict_terms"], row["soft_terms"]) == (strict_terms, soft_terms)
        blocked = strict_terms or sum(vocabulary.soft[term] for term in soft_terms) >= 1
        assert row["verdict"] == ("block" if blocked else "allow")


def test_tied_rules_block_and_empty_inputs_are_accepted(spark):
    pages = create_df(spark, "url string", [("a://b/",)])
    empty_vocabulary = Vocabulary(frozenset(), {})
    tied_rules = [Rule("allow", "b"), Rule("block", "b")]
    assert collect_sorted_tuples(
        classify_urls(pages, tied_rules, empty_vocabulary), "verdict"
    ) == [("block",)]
    assert collect_sorted_tuples(
        classify_urls(pages, [], empty_vocabulary), "verdict"
    ) == [("allow",)]
    assert (
        collect_dicts(classify_urls(create_df(spark, "url string", []), tied_rules))
        == []
    )
    with pytest.raises(ValueError):
        Vocabulary(frozenset(), {"alone": 1.0})


def test_query_reads_only_urls_and_does_not_shuffle(spark, medium_dir):
    verdicts = url_verdicts(spark, medium_dir)
    assert "html" not in get_executed_plan(
        verdicts
    ) and "Exchange" not in get_executed_plan(verdicts)
    outcomes = set(collect_sorted_tuples(verdicts, "rule IS NULL", "verdict"))
    assert outcomes == {
        (False, "allow"),
        (False, "block"),
        (True, "allow"),
        (True, "block"),
    }
