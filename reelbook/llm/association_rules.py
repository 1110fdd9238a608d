"""Association rules from sets of tokens to a label, mined by FP-growth."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reelbook.operators.skew import salted_join
from reelbook.storage.scratch import materialize, save

RULES_SCHEMA = (
    "antecedent array<string>, anchor string, support double, confidence double"
)

_BLOCK_TOKENS = 3


def mine_rules(
    examples: DataFrame,
    min_support: float,
    min_confidence: float,
    min_count: int,
    max_length: int,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict ``positive`` in ``examples``.

    A rule's ``antecedent`` has at most ``max_length`` tokens. It must match at least ``min_count``
    positive examples, and these must make up at least ``min_support`` of all examples and
    ``min_confidence`` of the matching ones. Supersets of another rule are dropped as redundant,
    since they add no matches. ``anchor`` is the rule's rarest token.
    """
    spark = examples.sparkSession
    stored = save(
        examples["tokens", "positive"].withColumn("id", monotonically_increasing_id())
    )
    min_positives = max(min_count, math.ceil(min_support * stored.count))
    frequent_tokens = save(
        stored.rows.select(explode("tokens").alias("token"), "positive")
        .groupBy("token")
        .agg(count("*").alias("uses"), count_if("positive").alias("positives"))
        .filter(col("positives") >= min_positives)
        .withColumn("is_rule", col("positives") / col("uses") >= min_confidence)
    )
    if not frequent_tokens.count:
        return spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{RULES_SCHEMA}>>"))
        )

    baskets = save(
        _build_baskets(stored.rows.filter("positive"), frequent_tokens.rows, max_length)
    )
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=min(1, (min_positives - 0.5) / baskets.count)
    )
    itemsets = fp_growth.fit(baskets.rows).freqItemsets.filter(
        size("items") <= max_length
    )
    candidates = materialize(
        itemsets.select(sort_array("items").alias("antecedent"))
        .withColumn("token", explode("antecedent"))
        .join(frequent_tokens.rows, "token")
        .groupBy("antecedent")
        .agg(min_by("token", struct("uses", "token")).alias("anchor"))
    )
    n_positives = count_if("positive")
    rules = materialize(
        match_rules(stored.rows, candidates)
        .groupBy("antecedent", "anchor")
        .agg(
            n_positives.alias("positives"),
            (n_positives / count("*")).alias("confidence"),
        )
        .filter(
            (col("positives") >= min_positives) & (col("confidence") >= min_confidence)
        )
        .withColumn("support", col("positives") / stored.count)
        .select("antecedent", "anchor", "support", "confidence")
    )
    redundant_rules = (
        match_rules(rules.select(col("antecedent").alias("tokens")), rules)
        .filter(size("antecedent") < size("tokens"))
        .select(col("tokens").alias("antecedent"))
    )
    return materialize(rules.join(redundant_rules, "antecedent", "left_anti"))


def match_rules(df: DataFrame, rules: DataFrame, keep_rows: bool = False) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of its ``tokens``.

    The rules form an inverted index keyed by anchor, so a row is only checked against rules whose
    rarest token it contains. With ``keep_rows``, every row also appears once with a null rule.
    """
    tokens = array_prepend("tokens", None) if keep_rows else col("tokens")
    postings = df.withColumn("anchor", explode(tokens))
    is_match = size(array_except("antecedent", "tokens")) == 0
    joined = salted_join(postings, rules, ["anchor"], "left" if keep_rows else "inner")
    return joined.filter(is_match | col("anchor").isNull())


def _build_baskets(
    positives: DataFrame, frequent_tokens: DataFrame, max_length: int
) -> DataFrame:
    """Split each example into small baskets that cover all of its candidate antecedents.

    FP-growth enumerates every subset of a repeated basket, which is intractable for large baskets.
    A token that is a rule by itself cannot appear in a longer rule, so it gets its own basket. The
    other tokens are split into blocks, and each combination of ``max_length`` blocks is a basket.
    This can overcount an itemset but never undercounts it, and ``mine_rules`` recounts the
    candidates exactly.
    """
    postings = positives.select("id", explode("tokens").alias("token"))
    baskets = (
        salted_join(postings, frequent_tokens.select("token", "is_rule"), ["token"])
        .groupBy("id", when(col("is_rule"), col("token")).alias("alone"))
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .withColumns({"block": lit(-1), "items": array().cast("array<string>")})
    )
    n_blocks = greatest(ceil(size("tokens") / _BLOCK_TOKENS), lit(max_length)).cast(
        "int"
    )
    for n_remaining in range(max_length, 0, -1):
        next_blocks = sequence(col("block") + 1, n_blocks - n_remaining)
        block_tokens = F.slice(
            "tokens", col("block") * _BLOCK_TOKENS + 1, _BLOCK_TOKENS
        )
        baskets = baskets.withColumn("block", explode(next_blocks))
        baskets = baskets.withColumn("items", concat("items", block_tokens))
    return baskets.select("items")
