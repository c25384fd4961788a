"""Allow or block URLs using manual site rules, falling back to association rules mined from labelled examples.

Each URL is treated as a basket of tokens. FP-growth finds the itemsets that are frequent among unwanted URLs, and
those that predict the label with enough confidence become rules (Liu et al., "Integrating Classification and
Association Rule Mining"). Rules are stored in an inverted index keyed by their rarest token, so a URL is tested
only against rules whose index token it contains. No Python code runs on the executors.

FP-growth enumerates every subset of a frequent basket, so it runs on short baskets only. Itemsets that occur in a
long basket are mined level-wise instead, and counted across all baskets. Baskets are never truncated.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import null_to_empty, store, stored
from tillhouse.llm.words import lower_ascii, plain_words
from tillhouse.operators.joins import join_lookup, skew_inner_join, union_all
from tillhouse.session import get_shuffle_partitions

# The label, encoded as a basket item. It cannot collide with a token because every token contains a colon.
_UNWANTED_LABEL = "unwanted"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Confidence must exceed the threshold by this many standard errors, because thousands of itemsets are tested.
_WILSON_Z_SCORE = 3.0
# Copies of a basket are distributed across tasks in chunks of this size.
_CHUNK_SIZE = 4096


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the path, query or fragment; empty if absent."""
    return lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and the query or fragment."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, each prefixed with its URL component, as in `host:casino`."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = plain_words(F.regexp_extract(url, _URL_PARTS_PATTERN, group))
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_block_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.6,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine the token itemsets that predict that a `url` is `unwanted`. Examples with a null label are ignored.

    A rule may have any number of tokens, but supersets of another rule are dropped. Labels that are independent of
    the URL produce no rules, except by chance when there are very many frequent itemsets.

    Args:
        min_support: Minimum fraction of all examples that must match and be unwanted, with a floor of five examples.
        min_confidence: Threshold that the unwanted fraction of the matching examples must significantly exceed.
        basket_tokens: Baskets with more frequent tokens than this are mined level-wise. Does not affect the result.

    Returns:
        One row per rule: its `tokens`, the rarest of them as `index_token`, its `support` count and `confidence`.
    """
    labelled = examples.filter(F.col("unwanted").isNotNull()).select(
        null_to_empty("url").alias("url"), "unwanted"
    )
    urls = labelled.groupBy("url").agg(
        F.count_if("unwanted").alias("support"), F.count("*").alias("matching")
    )
    with ExitStack() as stack:
        urls = stack.enter_context(stored(urls, "examples"))
        min_count = max(min_support * (urls.agg(F.sum("matching")).first()[0] or 0), 5)
        tokens = stack.enter_context(
            stored(_find_frequent_tokens(urls, min_count), "tokens")
        )
        baskets = stack.enter_context(
            stored(_build_baskets(urls, tokens, basket_tokens), "baskets")
        )
        itemsets = _mine_frequent_itemsets(baskets.filter(~F.col("long")), min_count)
        candidates = stack.enter_context(
            stored(itemsets.filter(_meets_min_confidence(min_confidence)), "candidates")
        )
        if not (long_baskets := baskets.filter(F.col("long"))).isEmpty():
            rules_by_level = _mine_rules_by_level(
                baskets, min_count, min_confidence, stack
            )
            candidates = union_all(
                [
                    _find_absent_itemsets(long_baskets, candidates, tokens),
                    *rules_by_level,
                ]
            )
        rules = candidates.select(
            "tokens",
            "support",
            (F.col("support") / F.col("matching")).alias("confidence"),
        )
        return store(
            _index_by_rarest_token(_drop_redundant_rules(rules), tokens), "rules"
        )


def classify_urls(
    df: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify the `url` of every row. A null URL, or one without `://`, has an empty host and path.

    The longest matching site rule takes precedence, with ties going to the first one listed. If no site rule
    matches, a URL is blocked when it contains all tokens of a mined rule.

    Returns:
        Every row with its `host`, `path`, site `rule`, `verdict`, and the highest-confidence matching `mined_rule`.
    """
    urls = df.select(null_to_empty("url").alias("url"), F.struct("*").alias("row"))
    baskets = urls.select("url").distinct().withColumn("own", url_tokens(F.col("url")))
    candidates = skew_inner_join(
        baskets.withColumn("index_token", F.explode_outer("own")),
        mined_rules,
        "index_token",
    )
    matches = candidates.filter(F.size(F.array_except("tokens", "own")) == 0)
    best_rule = F.array_join(
        F.max(F.struct("confidence", "tokens"))["tokens"], " & "
    ).alias("mined_rule")
    joined = join_lookup(
        urls, store(matches.groupBy("url").agg(best_rule), "matches"), "url"
    )

    host, path = F.col("host"), F.col("path")
    site_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    site_match = F.coalesce(
        *site_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    passthrough_cols = df.drop("host", "path", "rule", "verdict", "mined_rule").columns
    return joined.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    ).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        host,
        path,
        site_match["rule"].alias("rule"),
        F.coalesce(site_match["verdict"], mined_verdict).alias("verdict"),
        "mined_rule",
    )


def _support_aggregates() -> list[Column]:
    """Return aggregates for a group's total example count (`matching`) and unwanted example count (`support`)."""
    return [F.sum(name).alias(name) for name in ("support", "matching")]


def _find_frequent_tokens(urls: DataFrame, min_count: float) -> DataFrame:
    """Return the tokens found in at least `min_count` unwanted examples, with their total example counts."""
    counts = (
        urls.withColumn("token", F.explode(url_tokens(F.col("url"))))
        .groupBy("token")
        .agg(*_support_aggregates())
    )
    return counts.filter(F.col("support") >= min_count).select(
        "token", F.col("matching").alias("examples")
    )


def _build_baskets(
    urls: DataFrame, tokens: DataFrame, max_short_size: int
) -> DataFrame:
    """Return one row per distinct set of frequent tokens, with a `basket` id, its `items`, counts and `long` flag."""
    exploded = join_lookup(
        urls.withColumn("token", F.explode(url_tokens(F.col("url")))),
        tokens,
        "token",
        "inner",
    )
    url_items = exploded.groupBy(*urls.columns).agg(
        F.sort_array(F.collect_list("token")).alias("items")
    )
    baskets = url_items.groupBy("items").agg(*_support_aggregates())
    return baskets.withColumns(
        {
            "basket": F.monotonically_increasing_id(),
            "long": F.size("items") > max_short_size,
        }
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Run FP-growth and return the itemsets with enough support in `baskets`, with their counts in those baskets."""
    n_partitions = get_shuffle_partitions(baskets.sparkSession)
    total = baskets.agg(F.sum("matching")).first()[0] or 1
    positives = F.struct(
        F.array_append("items", _UNWANTED_LABEL).alias("items"),
        F.col("support").alias("copies"),
    )
    negatives = F.struct(
        "items", (F.col("matching") - F.col("support")).alias("copies")
    )
    labelled = baskets.select(F.inline(F.array(positives, negatives))).filter(
        F.col("copies") > 0
    )
    chunks = labelled.select(
        "items",
        F.explode(F.sequence("copies", F.lit(1), F.lit(-_CHUNK_SIZE))).alias("left"),
    )
    copies = F.array_repeat("items", F.least("left", F.lit(_CHUNK_SIZE)).cast("int"))
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / total, 1.0), numPartitions=n_partitions
    )
    repartitioned = chunks.repartition(
        min(n_partitions, math.ceil(total / _CHUNK_SIZE))
    )
    itemsets = fp_growth.fit(
        repartitioned.select(F.explode(copies).alias("items"))
    ).freqItemsets

    tokens = F.sort_array(F.array_remove("items", _UNWANTED_LABEL)).alias("tokens")
    support = F.max(
        F.when(F.array_contains("items", _UNWANTED_LABEL), F.col("freq"))
    ).alias("support")
    counts = (
        itemsets.filter(F.size(tokens) > 0)
        .groupBy(tokens)
        .agg(support, F.max("freq").alias("matching"))
    )
    return counts.filter(F.col("support") >= min_count)


def _find_absent_itemsets(
    baskets: DataFrame, itemsets: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return the itemsets that are not contained in any of the baskets."""
    postings = baskets.select("items", F.explode("items").alias("index_token"))
    candidates = skew_inner_join(
        postings,
        _index_by_rarest_token(itemsets.select("tokens"), tokens),
        "index_token",
    )
    matches = candidates.filter(F.size(F.array_except("tokens", "items")) == 0)
    return itemsets.join(matches.select("tokens").distinct(), "tokens", "left_anti")


def _mine_rules_by_level(
    baskets: DataFrame, min_count: float, min_confidence: float, stack: ExitStack
) -> Iterator[DataFrame]:
    """Yield the rules that occur in a long basket, one itemset size at a time, with their counts across all baskets.

    An itemset is extended until it becomes a rule or no superset of it can be one.
    """
    # A rule's support must exceed `min_confidence` times its match count by a margin. At best, a superset matches
    # only the baskets with a positive surplus, so summing over those gives an upper bound for pruning.
    max_surplus = F.sum(
        F.greatest(F.col("support") - min_confidence * F.col("matching"), F.lit(0.0))
    ).alias("surplus")
    margin = _WILSON_Z_SCORE * math.sqrt(
        (min_count - 0.5) * min_confidence * (1 - min_confidence)
    )
    is_candidate = (
        F.col("long") & (F.col("support") >= min_count) & (F.col("surplus") >= margin)
    )
    prefixes = baskets.withColumn("stem", F.array().cast("array<string>"))
    frontier = None
    while True:
        extended = prefixes.withColumn("token", F.explode("items")).drop("items")
        extended = extended.withColumn("tokens", F.array_append("stem", F.col("token")))
        counts = extended.groupBy("tokens").agg(
            *_support_aggregates(), F.max("long").alias("long"), max_surplus
        )
        level = counts.filter(is_candidate).select("tokens", "support", "matching")
        level = stack.enter_context(
            stored(
                level if frontier is None else _prune_candidates(level, frontier),
                "level",
            )
        )
        yield level.filter(_meets_min_confidence(min_confidence))
        if (frontier := level.filter(~_meets_min_confidence(min_confidence))).isEmpty():
            return
        extendable = join_lookup(
            extended, frontier.select("tokens"), "tokens", "left_semi"
        )
        suffixes = extendable.groupBy(*prefixes.drop("items").columns).agg(
            F.sort_array(F.collect_list("token")).alias("items")
        )
        prefixes = _extend_prefixes(
            stack.enter_context(stored(suffixes.filter(F.size("items") > 1), "stems"))
        )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Append each of the `items` to the prefix in `stem`, keeping the subsequent items as its possible extensions."""
    repartitioned = prefixes.repartition(
        get_shuffle_partitions(prefixes.sparkSession), "basket", "stem"
    )
    exploded = repartitioned.select("*", F.posexplode("items").alias("place", "token"))
    suffix = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded.withColumns(
        {"stem": F.array_append("stem", F.col("token")), "items": suffix}
    ).select(*prefixes.columns)


def _prune_candidates(candidates: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in `frontier` and each match more negative examples.

    A token that excludes no negative examples is redundant: confidence is at least as high without it.
    """
    negatives = F.col("matching") - F.col("support")
    subsets = candidates.withColumn(
        "part",
        F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))),
    )
    joined = join_lookup(
        subsets,
        frontier.select(F.col("tokens").alias("part"), negatives.alias("part_clean")),
        "part",
        "inner",
    )
    subset_counts = (
        joined.filter(negatives < F.col("part_clean"))
        .groupBy(*candidates.columns)
        .count()
    )
    return subset_counts.filter(F.col("count") == F.size("tokens")).drop("count")


def _meets_min_confidence(min_confidence: float) -> Column:
    """Check whether the Wilson lower bound of an itemset's confidence is at least `min_confidence`."""
    successes = F.col("support")
    trials = F.col("matching")
    z = _WILSON_Z_SCORE
    lower_bound = (
        successes
        + z * z / 2
        - z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    ) / (trials + z * z)
    return lower_bound >= min_confidence


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    bitmasks = F.sequence(F.lit(0), F.pow(F.lit(2), F.size("tokens")).cast("int") - 2)
    subsets = F.transform(
        bitmasks,
        lambda mask: F.filter("tokens", lambda _, index: F.getbit(mask, index) == 1),
    )
    antecedents = rules.select(F.col("tokens").alias("part"))
    redundant = join_lookup(
        rules.withColumn("part", F.explode(subsets)), antecedents, "part", "left_semi"
    )
    return rules.join(redundant.select("tokens"), "tokens", "left_anti")


def _index_by_rarest_token(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    rule_tokens = join_lookup(
        rules.withColumn("token", F.explode("tokens")), tokens, "token", "inner"
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        F.min(F.struct("examples", "token"))["token"].alias("index_token")
    )
