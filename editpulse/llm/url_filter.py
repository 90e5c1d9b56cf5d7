"""Allow or block URLs using site rules and association rules mined from labelled URLs.

Each URL is tokenised by host, path and query. FP-growth finds the token sets that frequently
co-occur with a verdict. Rules that meet the support and confidence thresholds are kept, unless a
shorter rule is at least as confident. Rules are stored in an inverted index keyed by their rarest
token, so each URL is checked against only a few candidate rules.

FP-growth enumerates every subset of a frequent itemset, so one site with long, uniform URLs would
produce exponentially many. Long URLs are therefore excluded from the FP-tree. Their itemsets are
mined level-wise, and extended only while another token could raise confidence. This loses no rules.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from editpulse.operators.hot_keys import salted_lookup_join
from editpulse.sources.workspace import Workspace

Verdict = Literal["allow", "block"]

RULE_SCHEMA = "key string, tokens array<string>, verdict string, confidence double, support double"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Verdicts are mined as items alongside the tokens. This prefix cannot collide with a token.
_VERDICT_ITEM = "verdict="


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: Verdict
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.net/en/`."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://`, up to `/`, `?` or `#`, lower-casing ASCII only."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return _extract_url_part(url, 2)


def extract_url_tokens(url: Column) -> Column:
    """Extract distinct lower-cased letter sequences, each prefixed with its URL part."""

    def tokenise_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenise_part("host", 1),
            tokenise_part("path", 2),
            tokenise_part("query", 3),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def mine_url_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 3,
    min_confidence: float = 0.9,
    tree_tokens: int = 10,
    url_column: str = "url",
    verdict_column: str = "verdict",
) -> DataFrame:
    """Mine association rules from URLs labelled `allow` or `block`, returning `RULE_SCHEMA` rows.

    A rule must hold for at least a `min_support` fraction of the distinct labelled URLs, and for
    at least `min_count` of them. URLs with more than `tree_tokens` frequent tokens are treated as
    long, which affects performance but not the result. Null URLs, other verdicts and duplicate
    rows are ignored. Empty input produces no rules.
    """
    spark = labelled_urls.sparkSession
    workspace = Workspace(spark, "url-rules")
    examples = labelled_urls.select(url_column, verdict_column).toDF("url", "verdict")
    examples = examples.filter(
        "url IS NOT NULL AND verdict IN ('allow', 'block')"
    ).distinct()
    examples = workspace.save(
        examples.select(
            monotonically_increasing_id().alias("example"),
            "verdict",
            extract_url_tokens(col("url")).alias("tokens"),
        )
    )
    num_examples = examples.count()
    min_freq = max(min_support * num_examples, min_count)
    if num_examples < min_freq:
        return spark.createDataFrame([], RULE_SCHEMA)

    example_tokens = examples.select(
        "example", "verdict", explode("tokens").alias("key")
    )
    frequent_tokens = workspace.save(
        example_tokens.groupBy("key").count().filter(col("count") >= min_freq)
    )
    baskets = workspace.save(
        _build_baskets(example_tokens, frequent_tokens, tree_tokens)
    )
    short_url_rules = _generate_confident_rules(
        _mine_short_url_itemsets(baskets, min_freq, workspace),
        num_examples,
        min_confidence,
    )
    long_url_rules = _generate_confident_rules(
        _mine_long_url_itemsets(baskets, min_freq, workspace),
        num_examples,
        min_confidence,
    )

    # FP-growth only sees short URLs, so its counts are incomplete for rules that match a long URL.
    long_urls = baskets.filter("is_long").select("has").distinct()
    undercounted_rules = _join_matching_rules(
        long_urls, _index_by_rarest_token(short_url_rules, frequent_tokens)
    )
    rules = short_url_rules.join(
        undercounted_rules.select("tokens").distinct(), "tokens", "left_anti"
    )
    rules = _keep_minimal_rules(workspace.save(rules.unionByName(long_url_rules)))
    indexed_rules = workspace.save(_index_by_rarest_token(rules, frequent_tokens))
    return workspace.finish(_drop_implied_rules(indexed_rules))


def _build_baskets(
    example_tokens: DataFrame, frequent_tokens: DataFrame, tree_tokens: int
) -> DataFrame:
    """Return each example's `verdict`, frequent tokens (`has`) and `is_long` flag."""
    matched_tokens = salted_lookup_join(
        example_tokens, frequent_tokens, ["key"], ["example"], "inner"
    )
    sorted_tokens = sort_array(collect_list("key")).alias("has")
    baskets = (
        matched_tokens.groupBy("example", "verdict").agg(sorted_tokens).drop("example")
    )
    return baskets.withColumn("is_long", size("has") > tree_tokens)


def _mine_short_url_itemsets(
    baskets: DataFrame, min_freq: float, workspace: Workspace
) -> DataFrame:
    """Mine frequent itemsets from short URLs with FP-growth. `freq` counts short URLs only."""
    verdict_item = concat(lit(_VERDICT_ITEM), "verdict")
    short_baskets = baskets.filter("NOT is_long").select(
        array_append("has", verdict_item).alias("items")
    )
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_freq - 0.5) / max(short_baskets.count(), min_freq),
    )
    return workspace.save(
        fp_growth.fit(short_baskets).freqItemsets.filter(col("freq") >= min_freq)
    )


def _mine_long_url_itemsets(
    baskets: DataFrame, min_freq: float, workspace: Workspace
) -> DataFrame:
    """Mine frequent itemsets that occur in a long URL, level by level. `freq` counts all URLs.

    An itemset is pruned if it matches the same URLs with one token removed, and is not extended if
    all its URLs share a verdict. In both cases, a shorter rule would be equally confident.
    """
    counts = count("*").alias("urls"), count_if(col("verdict") == "block").alias(
        "blocked"
    )
    empty_itemset = array().cast("array<string>").alias("items")
    candidates = baskets.groupBy("has", "is_long").agg(*counts, empty_itemset)
    last_item = coalesce(array_max("items"), lit(""))
    next_token = explode(F.filter("has", lambda token: token > last_item))
    sums = [F.sum(name).alias(name) for name in ("urls", "blocked")]
    allowed_count = col("urls") - col("blocked")

    levels, extendable_itemsets = [], None
    while True:
        candidates = candidates.withColumn("next", next_token)
        candidates = candidates.withColumn(
            "items", array_append("items", col("next"))
        ).drop("next")
        level = candidates.groupBy("items").agg(
            *sums, bool_or("is_long").alias("is_long")
        )
        level = level.filter(
            col("is_long") & (greatest("blocked", allowed_count) >= min_freq)
        )
        levels.append(
            workspace.save(
                _prune_redundant_itemsets(level, extendable_itemsets)
                if levels
                else level
            )
        )
        extendable_itemsets = levels[-1].filter(least("blocked", allowed_count) > 0)
        if extendable_itemsets.isEmpty():
            break
        candidates = workspace.save(
            salted_lookup_join(
                candidates,
                extendable_itemsets.select("items"),
                ["items"],
                ["has"],
                "inner",
            )
        )

    def build_itemset(freq: Column, *verdicts: Verdict) -> Column:
        items = concat(
            "items", array(*(lit(_VERDICT_ITEM + name) for name in verdicts))
        )
        return struct(items.alias("items"), freq.alias("freq"))

    variants = (
        build_itemset(col("urls")),
        build_itemset(col("blocked"), "block"),
        build_itemset(allowed_count, "allow"),
    )
    itemsets = reduce(DataFrame.union, levels).select(inline(array(*variants)))
    return itemsets.filter(col("freq") >= min_freq)


def _prune_redundant_itemsets(level: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep itemsets whose leave-one-out subsets are all in `previous_level` with higher support."""
    subsets = level.withColumn("part", explode(_leave_one_out_subsets("items")))
    subset_counts = previous_level.select(
        col("items").alias("part"), col("urls").alias("part_urls")
    )
    match_counts = (
        subsets.join(subset_counts, "part")
        .filter("urls < part_urls")
        .groupBy(*level.columns)
        .count()
    )
    return match_counts.filter(col("count") == size("items")).drop("count")


def _leave_one_out_subsets(column: str) -> Column:
    return transform(column, lambda token: array_remove(column, token))


def _generate_confident_rules(
    itemsets: DataFrame, num_examples: int, min_confidence: float
) -> DataFrame:
    verdict_items = F.filter("items", lambda item: item.startswith(_VERDICT_ITEM))
    parsed_itemsets = itemsets.select(
        sort_array(array_except("items", verdict_items)).alias("tokens"),
        substr(get(verdict_items, 0), lit(len(_VERDICT_ITEM) + 1)).alias("verdict"),
        "freq",
    )
    antecedent_counts = parsed_itemsets.filter("verdict IS NULL").select(
        "tokens", col("freq").alias("matched")
    )
    rules = (
        parsed_itemsets.filter("verdict IS NOT NULL")
        .join(antecedent_counts, "tokens")
        .select(
            "tokens",
            "verdict",
            (col("freq") / col("matched")).alias("confidence"),
            (col("freq") / num_examples).alias("support"),
        )
    )
    return rules.filter(col("confidence") >= min_confidence)


def _keep_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that would be at least as confident with one token removed."""
    subsets = rules.withColumn("shorter", explode(_leave_one_out_subsets("tokens")))
    shorter_rules = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("rival")
    )
    redundant_rules = subsets.join(shorter_rules, ["shorter", "verdict"]).filter(
        "rival >= confidence"
    )
    return rules.join(
        redundant_rules.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _drop_implied_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a strict superset of those of a rule with confidence 1."""
    matches = _join_matching_rules(
        rules.select(col("tokens").alias("has")), rules.filter("confidence = 1")
    )
    supersets = matches.filter("has != tokens").select(col("has").alias("tokens"))
    return rules.join(supersets, "tokens", "left_anti").select(*rules.columns)


def _join_matching_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of `has`, using the inverted index."""
    probes = token_sets.withColumn("key", explode("has"))
    return probes.join(rules, "key").filter(size(array_except("tokens", "has")) == 0)


def _index_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("key", explode("tokens")).join(
        frequent_tokens, "key"
    )
    rarest_token = F.min(struct("count", "key"))["key"].alias("key")
    return (
        rule_tokens.groupBy(*rules.columns)
        .agg(rarest_token)
        .select("key", *rules.columns)
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    default: Verdict = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict`, `mined_rule` and `mined_confidence`.

    The longest matching site `rule` takes precedence, then the most confident mined rule whose
    tokens all appear in the URL, then `default`. Ties resolve to `block`. A URL that is null or
    has no `://` gets an empty host and path and the default verdict. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces no rows.
    """
    url = col("url")
    url_counts = (
        pages.select(id_column, url_column)
        .toDF("id", "url")
        .groupBy("id", "url")
        .count()
    )
    probes = url_counts.withColumn("has", extract_url_tokens(url)).withColumn(
        "key", explode_outer("has")
    )
    has_all_tokens = size(array_except("tokens", "has")) == 0
    rule_priority = struct("confidence", "verdict", "support", "tokens")
    matched = (
        probes.join(mined_rules, "key", "left")
        .groupBy("id", "url", "count")
        .agg(F.max(when(has_all_tokens, rule_priority)).alias("mined"))
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("site", _match_longest_rule(site_rules, col("host"), col("path")))
        .withColumn("repeat", explode(sequence(lit(1), "count")))
    )
    return matched.select(
        col("id").alias(id_column),
        "host",
        "path",
        col("site.name").alias("rule"),
        coalesce("site.verdict", "mined.verdict", lit(default)).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        col("mined.confidence").alias("mined_confidence"),
    )


def get_site_verdict(url: Column, site_rules: Sequence[SiteRule]) -> Column:
    """Return the verdict of the longest site rule that matches a URL, or null if none does."""
    return _match_longest_rule(site_rules, extract_host(url), extract_path(url))[
        "verdict"
    ]


def _match_longest_rule(
    site_rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    """Return the name and verdict of the longest matching site rule, or null.

    Site rules are few and hand-written, so they are compiled into one expression to avoid a join.
    """
    dotted_host = concat(lit("."), host)
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            site_rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
