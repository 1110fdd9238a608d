"""URL filtering with site rules, falling back to association rules mined from labelled URLs.

Uses only built-in Spark functions and Spark ML's FP-growth.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    lit,
    lower,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from reelbook.llm.association_rules import match_rules, mine_rules
from reelbook.llm.rows import ascii_lower, repeat_rows

ALLOW = "allow"
BLOCK = "block"

# Words that are common in the host names of gambling, adult, drug, advertising and spam sites.
SUSPECT_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def label_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    suspect_words: Collection[str] = SUSPECT_HOST_WORDS,
) -> DataFrame:
    """Generate weak labels (``url``, ``blocked``) for use when no manual labels are available.

    A URL takes the verdict of its matching site rule. If none matches, it is blocked when its host
    contains one of the ``suspect_words``.
    """
    parsed = _with_site_rule(pages.select("url"), site_rules)
    is_suspect = exists(
        _split_words(col("host")), lambda word: word.isin(list(suspect_words))
    )
    return parsed.select(
        "url", coalesce(col("verdict") == BLOCK, is_suspect).alias("blocked")
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_count: int = 5,
    max_length: int = 3,
) -> DataFrame:
    """Mine token sets that predict ``blocked`` from ``labelled_urls`` (``url``, ``blocked``).

    A token is a sequence of letters prefixed with its URL component, such as ``host:casino``. See
    ``mine_rules`` for the thresholds and output schema. Rows with a null URL or label are dropped
    and the rest are deduplicated. Empty input produces no rules. Other columns are ignored.
    """
    deduped = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = deduped.select(url_tokens("url"), "blocked").toDF("tokens", "positive")
    return mine_rules(examples, min_support, min_confidence, min_count, max_length)


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return the verdict and matching rules for each row of ``pages`` (``page_id``, ``url``).

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule``
    and ``confidence``. The longest matching site rule takes precedence, with ties broken by list
    order. If none matches, a page is blocked when any of ``mined_rules`` matches. ``mined_rule`` is
    the match with the highest confidence, with ties broken by highest support, then token order.

    A null URL or one without ``://`` has an empty host and path and is allowed. Long URLs are not
    truncated. Null ids and duplicate rows are preserved. Empty input produces an empty result.
    Other columns are ignored.
    """
    urls = pages.select("page_id", "url", url_tokens("url").alias("tokens"))
    is_input_row = col("antecedent").isNull()
    sort_key = struct(-col("confidence"), -col("support"), "antecedent", "confidence")
    best_match = F.min(when(~is_input_row, sort_key))
    matched = (
        match_rules(urls, mined_rules, keep_rows=True)
        .groupBy("page_id", "url")
        .agg(count_if(is_input_row).alias("copies"), best_match.alias("best"))
    )
    mined_verdict = when(col("best").isNull(), ALLOW).otherwise(BLOCK)
    return _with_site_rule(repeat_rows(matched, "copies"), site_rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", mined_verdict).alias("verdict"),
        array_join("best.antecedent", " ").alias("mined_rule"),
        "best.confidence",
    )


def url_tokens(url: Column | str) -> Column:
    """Return the distinct tokens of a URL's host, path and query."""

    def tokenize(prefix: str, group_index: int) -> Column:
        return transform(
            _split_words(_part(url, group_index)),
            lambda word: concat(lit(f"{prefix}:"), word),
        )

    token_arrays = (
        tokenize("host", _HOST),
        tokenize("path", _PATH),
        tokenize("query", _QUERY),
    )
    return array_distinct(concat(*token_arrays))


def _part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"\P{L}+"), "")


def _with_site_rule(df: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching site ``rule`` with its ``verdict``."""
    host = ascii_lower(_part("url", _HOST))
    parsed = df.withColumns({"host": host, "path": _part("url", _PATH)})
    longest_first = sorted(site_rules, key=lambda rule: -len(rule.name))
    conditions = [(rule, rule.fits(col("host"), col("path"))) for rule in longest_first]
    null_string = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(when(matches, rule.name) for rule, matches in conditions), null_string
            ),
            "verdict": coalesce(
                *(when(matches, rule.verdict) for rule, matches in conditions),
                null_string,
            ),
        }
    )
