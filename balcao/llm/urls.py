"""Classify pages by URL using site rules, falling back to a term blocklist."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, size, struct, when

from balcao.llm.columns import ascii_lower, sanitized_text, expand_struct
from balcao.llm.tasks import make_arrow_udf

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match indicates a pornography, gambling, pharma spam or piracy site.
STRICT_TERMS = tuple("""
    camgirl camgirls hentai porn porno xxx
    casino casinos cassino sportsbook
    cialis levitra viagra
    keygen warez
    """.split())
# Terms that are suspicious only in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys("adult escort escorts nude nudes sex sexy".split(), 2.0),
    **dict.fromkeys(
        "apostas bet bets betting jackpot lottery poker slots".split(), 2.0
    ),
    **dict.fromkeys(
        "ads clickbait crack payday pharma pills replica spam torrent".split(), 2.0
    ),
    **dict.fromkeys(
        "bonus cam cash cheap click dating discount farm free girls hot".split(), 1.0
    ),
    **dict.fromkeys("loan loans prize promo track tracker win x".split(), 1.0),
}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_LIST_TYPE = pa.list_(pa.string())
_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_terms": _TERM_LIST_TYPE,
        "soft_terms": _TERM_LIST_TYPE,
        "soft_weight": pa.float64(),
    }
)
_TERM_MATCHES_SCHEMA = "struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must say {ALLOW} or {BLOCK}, not {self.verdict}.")

    @property
    def name(self) -> str:
        """The host and path together, such as `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms that block a URL on one strict match or enough distinct soft matches."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 3.0

    def hits(self, url: str) -> tuple[list[str], list[str], float]:
        """Return a URL's sorted distinct strict and soft terms, and the total soft term weight.

        Matching is case-insensitive and runs on the percent-decoded URL. Terms that are part of a
        longer word do not match.
        """
        text = f"/{unquote(url).lower()}/"
        strict, soft = set(), set()
        for end, (term, is_strict) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha()):
                (strict if is_strict else soft).add(term)
        return (
            sorted(strict),
            sorted(soft),
            sum(self.soft[term] for term in sorted(soft)),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for terms, is_strict in ((self.soft, False), (self.strict, True)):
            for term in terms:
                automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        return automaton


DEFAULT_TERM_BLOCKLIST = TermBlocklist(STRICT_TERMS, SOFT_TERMS)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Add an allow or block `verdict` for each row's `url`, plus the columns that explain it.

    * `host`: the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased;
    * `path`: the text after the host up to `?` or `#`;
    * `rule`: the name of the longest matching rule (the first on ties), which sets the verdict;
    * `strict_terms`, `soft_terms` and `soft_weight`: the blocklist matches in the full, untruncated
      URL, which set the verdict when no rule matches.

    Without `://`, host and path are empty. Null or empty URLs are allowed. Duplicate rows are
    classified independently, and no shuffle is needed.
    """
    spark = pages.sparkSession
    broadcast = spark.sparkContext.broadcast(blocklist)

    def match_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast.value.hits(url) for url in urls.to_pylist()], _TERM_MATCHES_TYPE
        )

    url = sanitized_text("url")
    annotated = expand_struct(
        pages, make_arrow_udf(spark, match_terms, _TERM_MATCHES_SCHEMA)(url)
    ).withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    is_blocklisted = (size("strict_terms") > 0) | (
        (size("soft_terms") >= blocklist.min_soft_terms)
        & (col("soft_weight") >= blocklist.min_soft_weight)
    )
    rule_verdicts = (
        when(
            rule.fits(col("host"), col("path")),
            _verdict_struct(rule.name, lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    blocklist_verdict = _verdict_struct(
        None, when(is_blocklisted, BLOCK).otherwise(ALLOW)
    )
    return expand_struct(annotated, coalesce(*rule_verdicts, blocklist_verdict))


def _verdict_struct(rule_name: str | None, verdict: Column) -> Column:
    return struct(lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict"))
