"""Classify pages by URL using explicit allow/block rules, then a weighted vocabulary of terms.

One Aho-Corasick automaton per task finds all terms in a single pass over each URL, regardless of
vocabulary size. The rules and vocabulary are serialised with the tasks, so there is no shuffle,
and only the URL column is read.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from dockwind.llm.columns import ascii_lower, pack_row, unpack_row

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the path prefix `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class Vocabulary:
    """A blocklist of URL terms.

    A URL is blocked if it contains any `strict` term, or if the weights of its distinct `soft`
    terms sum to at least `soft_limit`.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    soft_limit: float = 1.0

    def __post_init__(self):
        if not all(0 < weight < self.soft_limit for weight in self.soft.values()):
            raise ValueError(
                "a soft term must weigh something, but less than the limit"
            )


# Terms typical of adult, gambling, pharmacy, piracy and advertising sites. It takes two high-weight
# or three low-weight soft terms to reach the threshold.
DEFAULT_VOCABULARY = Vocabulary(
    strict=frozenset(
        "porn porno xxx hentai casino casinos sportsbook viagra cialis warez keygen".split()
    ),
    soft=dict.fromkeys(
        "adult sex nude escort webcam bet bets betting poker slots jackpot roulette pills pharmacy "
        "torrent crack replica payday ads spam cheap free".split(),
        0.5,
    )
    | dict.fromkeys(
        "bonus win prize dating hot buy discount loans click track".split(), 0.34
    ),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `verdict` and matched terms for each page's `url`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII lower-cased; the path follows
    it up to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching
    rule wins, with ties broken by the longer host and then in favour of block. If no rule matches,
    the vocabulary determines the verdict, and it allows null or empty URLs.

    Terms are matched against the whole percent-decoded, lower-cased URL and must not be adjacent to
    a letter. `strict_terms` and `soft_terms` list the distinct matches. Rows are classified
    independently and duplicates are kept. The six output columns replace any of the same name.
    """
    classified = _with_verdicts(pages, rules, vocabulary)
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def drop_blocked_pages(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    return unpack_row(
        _with_verdicts(pages, rules, vocabulary).filter("verdict = 'allow'")
    )


def _with_verdicts(
    pages: DataFrame, rules: Sequence[Rule], vocabulary: Vocabulary
) -> DataFrame:
    url = coalesce(col("url"), lit(""))
    is_flagged = (size("terms.strict") > 0) | (
        col("terms.weight") >= vocabulary.soft_limit
    )
    return (
        pack_row(
            pages,
            host=regexp_extract(url, _HOST_PATH_PATTERN, 1),
            path=regexp_extract(url, _HOST_PATH_PATTERN, 2),
            terms=_find_url_terms(url, vocabulary),
        )
        .withColumn("host", ascii_lower(col("host")))
        .withColumn("best", _best_matching_rule(rules))
        .withColumns(
            {
                "rule": concat("best.host", "best.path"),
                "verdict": coalesce(
                    "best.verdict", when(is_flagged, "block"), lit("allow")
                ),
                "strict_terms": col("terms.strict"),
                "soft_terms": col("terms.soft"),
            }
        )
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    rule_structs = [
        struct(lit(rule.host.lower()), lit(rule.path), lit(rule.verdict))
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rule_array = array(*rule_structs).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return get(F.filter(rule_array, matches_url), 0)


def _find_url_terms(url: Column, vocabulary: Vocabulary) -> Column:
    strict = {term.lower() for term in vocabulary.strict}
    soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    @arrow_udf("strict array<string>, soft array<string>, weight double")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = [
                _match_whole_terms(automaton, unquote(text).lower())
                for text in urls.to_pylist()
            ]
            soft_matches = [sorted(hits & soft.keys()) for hits in matches]
            columns = {
                "strict": pa.array(
                    [sorted(hits & strict) for hits in matches], pa.list_(pa.utf8())
                ),
                "soft": pa.array(soft_matches, pa.list_(pa.utf8())),
                "weight": pa.array(
                    [sum(map(soft.get, hits)) for hits in soft_matches], pa.float64()
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    return match_terms(url)


def _match_whole_terms(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    if not len(automaton):
        return set()
    padded = f" {text} "
    return {
        term
        for end_index, term in automaton.iter(text)
        if not padded[end_index + 1 - len(term)].isalpha()
        and not padded[end_index + 2].isalpha()
    }
