"""URL classification using curated rules, falling back to association rules mined from labelled URLs.

Everything here runs in the JVM: built-in functions, joins and MLlib's FP-growth.
"""

from collections.abc import Iterator, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from matchlake.operators.joins import attach
from matchlake.operators.merge import union_all
from matchlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(_extract_url_part(url, 1), _ALPHABET.upper(), _ALPHABET)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct host, path and query tokens, such as ``host:casino``, and the full host as ``site:...``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    site = array_remove(array(concat(lit("site:"), extract_host(url))), "site:")
    return array_distinct(
        concat(
            site,
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def create_curated_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create curated rules from a few (``verdict``, ``host``, ``path``) tuples. Read long lists from a table."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    The join uses an inverted index keyed on each rule's rarest token, so a row is only compared with
    rules that it is likely to match.
    """
    inverted_index = rules.select(
        col("rarest").alias("token"), struct("*").alias("rule")
    )
    candidates = df.withColumn("token", explode("tokens")).join(inverted_index, "token")
    return candidates.filter(size(array_except("rule.tokens", "tokens")) == 0).drop(
        "token"
    )


def _match_count_aggregates() -> tuple[Column, Column]:
    return count_if("blocked").alias("hits"), F.count("*").alias("matches")


def _count_rule_matches(rules: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the examples that each rule matches (``matches``) and how many of those are blocked (``hits``)."""
    matched = _join_matching_rules(examples.select("blocked", "tokens"), rules)
    return (
        matched.groupBy("rule")
        .agg(*_match_count_aggregates())
        .select("rule.*", "hits", "matches")
    )


def _grow_minimal_rules(
    seeds: DataFrame,
    baskets: DataFrame,
    singletons: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the minimal rules contained in the seeds' ``tokens``, extending ``singletons`` one token per level.

    Each token of a minimal rule excludes an allowed URL that the other tokens match; otherwise the rule would be at
    least as confident without it. Extending only such itemsets loses no rules and prunes many redundant candidates.
    """
    frontier, itemset_size = singletons, 1
    while not (seeds.isEmpty() or frontier.isEmpty()):
        itemset_size += 1
        candidates = materialize(
            _join_matching_rules(seeds, frontier)
            .select(
                "rule.*", explode(array_except("tokens", "rule.tokens")).alias("added")
            )
            .distinct()
            .groupBy(sort_array(array_append("tokens", col("added"))).alias("tokens"))
            .agg(
                F.count("*").alias("parts"),
                min_by("rarest", struct("matches", "rarest")).alias("rarest"),
                F.min(col("matches") - col("hits")).alias("allowed_by_parts"),
            )
            .filter(col("parts") == itemset_size)
        )
        match_counts = _count_rule_matches(candidates, baskets)
        non_redundant = materialize(
            match_counts.filter(is_frequent).filter("matches - hits < allowed_by_parts")
        )
        yield non_redundant.filter(is_confident).select("tokens")
        frontier = non_redundant.filter(~is_confident)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    tree_depth: int = 10,
) -> DataFrame:
    """Mine the minimal token sets that predict ``blocked`` from (``url``, ``blocked``) rows.

    Each rule has its ``tokens``, the ``rarest`` of them, its ``support`` (the fraction of all URLs that match and are
    blocked; at least ``min_urls`` URLs) and its ``confidence`` (the fraction of its matches that are blocked).

    Rows with a null are ignored. URLs are deduplicated, and a URL counts as blocked if any of its rows is.

    FP-growth enumerates up to 2**n itemsets for a URL with n frequent tokens. URLs with more than ``tree_depth`` such
    tokens therefore use a level-wise search instead, which stops at minimal rules. Support and confidence are computed
    over all URLs, and the result does not depend on ``tree_depth``.
    """
    examples = materialize(
        labelled_urls.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(bool_or("blocked").alias("blocked"))
        .withColumn("tokens", tokenize_url("url"))
    )
    num_urls = max(examples.count(), 1)
    min_hits = max(min_urls, min_support * num_urls)
    confidence = (col("hits") / col("matches")).alias("confidence")
    is_frequent = col("hits") >= min_hits
    is_confident = confidence >= min_confidence
    url_tokens = examples.select("url", "blocked", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        url_tokens.groupBy("token").agg(*_match_count_aggregates()).filter(is_frequent)
    )
    singletons = frequent_tokens.select(
        array("token").alias("tokens"), col("token").alias("rarest"), "hits", "matches"
    )

    # A token that is a rule by itself cannot be part of another minimal rule, so exclude it from the baskets.
    baskets = materialize(
        attach(url_tokens, frequent_tokens.filter(~is_confident), ["token"], "inner")
        .groupBy("url", "blocked")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .drop("url")
    )
    is_long = size("tokens") > tree_depth
    items = array_compact(array_append("tokens", when(col("blocked"), BLOCK)))
    short_baskets = baskets.filter(~is_long).select(items.alias("items"))
    fp_growth = FPGrowth(
        minSupport=min((min_hits - 0.5) / max(short_baskets.count(), 1), 1.0),
        minConfidence=min_confidence,
    )
    association_rules = fp_growth.fit(short_baskets).associationRules.filter(
        array_contains("consequent", BLOCK)
    )
    antecedents = association_rules.select(sort_array("antecedent").alias("tokens"))
    # A rule that matches no long blocked URL is as frequent, and at least as confident, among the short URLs alone.
    seeds = baskets.filter(is_long & col("blocked")).select("tokens").distinct()
    levelwise_rules = _grow_minimal_rules(
        seeds, baskets, singletons.filter(~is_confident), is_frequent, is_confident
    )
    candidate_rules = materialize(
        union_all(
            [
                singletons.filter(is_confident).select("tokens"),
                antecedents,
                *levelwise_rules,
            ]
        )
        .withColumn("token", explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(min_by("token", struct("matches", "token")).alias("rarest"))
    )
    confident_rules = materialize(
        _count_rule_matches(candidate_rules, examples)
        .filter(is_confident)
        .select(
            "tokens", "rarest", (col("hits") / num_urls).alias("support"), confidence
        )
    )
    non_minimal = _join_matching_rules(
        confident_rules.select("tokens"), confident_rules
    ).filter("size(rule.tokens) < size(tokens)")
    return materialize(
        confident_rules.join(non_minimal.select("tokens"), "tokens", "left_anti")
    )


def _match_curated_rules(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return each ``url`` that matches a curated rule, with the longest matching rule as ``listed``."""
    host_labels = split(extract_host("url"), r"\.")
    max_labels = curated_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = transform(
        sequence(lit(1), least(size(host_labels), lit(max_labels))),
        lambda count: array_join(F.slice(host_labels, -count, count), "."),
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule), length("host"), col("verdict"), rule.alias("rule")
    )
    return (
        urls.select("url", explode(suffixes).alias("host"))
        .join(curated_rules.select("verdict", "host", "path").dropna(), "host")
        .filter(extract_path("url").startswith(col("path")))
        .groupBy("url")
        .agg(F.max(precedence).alias("listed"))
    )


def classify_urls(
    df: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each ``url``.

    A curated rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match sets the verdict and is reported in ``rule``; ties prefer the longer host, then
    ``block``. If no curated rule matches, a URL is blocked if it matches a rule from ``mine_rules``; the most
    confident one is reported in ``mined_rule``. A null URL, or one without ``://``, has an empty host and path and
    matches no mined rule.
    """
    urls = materialize(df.select("url").distinct())
    precedence = struct(
        "rule.confidence", "rule.support", array_join("rule.tokens", " ").alias("name")
    )
    mined_matches = _join_matching_rules(
        urls.withColumn("tokens", tokenize_url("url")), mined_rules
    )
    wrapped = df.select("url", struct("*").alias("row"))
    joined = attach(wrapped, _match_curated_rules(urls, curated_rules), ["url"])
    joined = attach(
        joined,
        mined_matches.groupBy("url").agg(F.max(precedence).alias("mined")),
        ["url"],
    )
    added_columns = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "rule": col("listed.rule"),
        "verdict": coalesce(
            "listed.verdict", when(isnull("mined"), ALLOW).otherwise(BLOCK)
        ),
        "mined_rule": col("mined.name"),
        "confidence": col("mined.confidence"),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in df.columns
        if name.lower() not in added_columns
    }
    return joined.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )
