"""Tests that site rules take precedence and mined rules match brute-force enumeration."""

import random
import re
from collections import Counter
from itertools import combinations

from reelbook.llm import queries
from reelbook.llm.association_rules import match_rules, mine_rules
from reelbook.llm.url_filter import classify_urls, label_urls, mine_block_rules
from tests.llm.support import documents, generate_text
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    read_rows,
    collect_tuples,
)

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def test_site_rules_on_edge_case_urls(spark):
    long_path = "/" + "/".join(generate_text(1, 5000).split())
    cases = [
        (
            "http://a.example.net/en/1?x=/fr/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("HTTP://Example.NET/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/#://org/fr/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "http://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("://ÉX.org/fr/", "Éx.org", "/fr/", "org/fr/", "allow"),
        (f"http://example.net{long_path}", "example.net", long_path, "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1]), (None, cases[-1])]
    pages_df = documents(
        spark, [(page_id, case[0]) for page_id, case in rows], PAGES_SCHEMA
    )
    rules_df = mine_block_rules(documents(spark, [], LABELLED_SCHEMA))
    verdicts_df = classify_urls(pages_df, queries.SITE_RULES, rules_df).drop(
        "mined_rule", "confidence"
    )
    assert_same_rows(verdicts_df, [(page_id, *case[1:]) for page_id, case in rows])
    assert (
        collect_tuples(classify_urls(documents(spark, [], PAGES_SCHEMA), [], rules_df))
        == []
    )


def test_mining_and_matching_equal_brute_force(spark, as_if_large):
    rng, examples = random.Random(0), []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdefghijklmnop", rng.randint(0, 13)))
        matches_known_rule = any(set(rule) <= set(tokens) for rule in ("ap", "bio"))
        examples.append((tokens, matches_known_rule or rng.random() < 0.05))
    # Standard FP-growth would enumerate all 2**26 subsets of these tokens, each a rule on its own.
    examples += [(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), True)] * 21
    # It would do the same for these tokens, which are frequent but do not predict the label.
    examples += [
        ([f"t{n:02}" for n in range(26)], positive) for positive in (True, False)
    ] * 21
    counts, positives = Counter(), Counter()
    for tokens, positive in examples:
        subsets = [subset for n in (1, 2, 3) for subset in combinations(tokens, n)]
        counts.update(subsets)
        positives.update(subsets * positive)
    strong_rules = {
        rule for rule, n in positives.items() if n >= 20 and n / counts[rule] >= 0.9
    }
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(
            subset in strong_rules
            for n in range(len(rule))
            for subset in combinations(rule, n)
        )
    ]
    assert {("a", "p"), ("b", "i", "o"), ("Z",)} <= set(minimal_rules)

    examples_df = frame(spark, "tokens array<string>, positive boolean", examples)
    rules_df = mine_rules(
        examples_df, min_support=0.01, min_confidence=0.9, min_count=20, max_length=3
    )
    assert_same_rows(
        rules_df.select("antecedent", "support", "confidence"),
        [
            (list(r), positives[r] / len(examples), positives[r] / counts[r])
            for r in minimal_rules
        ],
    )
    assert_same_rows(
        match_rules(examples_df, rules_df).select("tokens", "antecedent"),
        [
            (tokens, list(r))
            for tokens, _ in examples
            for r in minimal_rules
            if set(r) <= set(tokens)
        ],
    )


def test_mined_rule_blocks_unseen_urls_unless_site_rule_allows_them(spark):
    # Synthetic sites: neither "free" nor "prize" predicts blocking on its own.
    labelled_rows = [(None, True), ("http://free.example/prize", None)]
    for n in range(10):
        labelled_rows += [
            (f"http://free.example/prize/{n}", True),
            (f"http://free.example/{n}", False),
        ]
        labelled_rows += [
            (f"http://club.example/prize/{n}", False),
            ("http://once.example/", True),
        ]
    rules_df = mine_block_rules(documents(spark, labelled_rows, LABELLED_SCHEMA))
    urls = [
        "http://FREE-7.test/a/prize.html",
        "http://free.test/",
        "http://prize.test/free",
    ]
    urls += ["http://once.example/", "http://free.org/fr/prize"]
    verdicts_df = classify_urls(
        documents(spark, list(enumerate(urls)), PAGES_SCHEMA),
        queries.SITE_RULES,
        rules_df,
    )
    assert collect_tuples(
        verdicts_df.orderBy("page_id").select("verdict", "mined_rule", "confidence")
    ) == [
        ("block", "host:free path:prize", 1.0),
        *[("allow", None, None)] * 3,
        ("allow", "host:free path:prize", 1.0),
    ]


def test_long_blocked_path_yields_only_single_token_rules(spark):
    words = sorted({word.strip(",.") for word in generate_text(1, 2000).split()})
    labelled_rows = [(f"http://example/{'/'.join(words)}?{n}", True) for n in range(10)]
    labelled_rows += [(f"http://example/{n}", False) for n in range(10)]
    rules_df = mine_block_rules(documents(spark, labelled_rows, LABELLED_SCHEMA))
    assert len(words) > 500
    assert_same_rows(
        rules_df.select("antecedent"), [([f"path:{word}"],) for word in words]
    )


def test_weak_labels(spark):
    cases = {
        "http://x.net/": True,
        "http://casino.org/fr/": False,
        "http://my-casino.com/": True,
    }
    cases |= {"http://roads.com/casino": False, None: False}
    pages_df = documents(spark, list(enumerate(cases)), PAGES_SCHEMA)
    assert_same_rows(label_urls(pages_df, queries.SITE_RULES), cases.items())


def test_query_classifies_every_page_without_python_udfs(spark, large_dir):
    verdicts_df = queries.url_verdicts(spark, large_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert len(rows) == len(read_rows(large_dir, "pages"))
    # In this dataset, a host contains a hyphen if and only if it is spam.
    is_correct = [
        (row.verdict == "block") == ("-" in row.host)
        for row in rows
        if row.rule is None
    ]
    assert any(row.verdict == "block" for row in rows if row.rule is None)
    assert sum(is_correct) > 0.99 * len(is_correct)
