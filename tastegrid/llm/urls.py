"""URL filtering with hand-written allow/block site rules, falling back to mined association rules.

Site rules never cover the whole web, but the URLs they match serve as labelled examples. Token
combinations associated with a verdict in those examples are used to classify unlisted sites.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tastegrid.llm.association_rules import AssociationRules, PruningConfig
from tastegrid.llm.frames import ascii_lower, join_lookup, text_key
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to the next `/`, `?` or `#`. Empty without a `://`."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next `?` or `#`."""
    return _part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct tokens, each prefixed with its URL component, such as `host:shop` or `path:en`."""

    def tokenize(group: int, component: str) -> Column:
        tokens = regexp_extract_all(lower(_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(
        concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def build_site_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of `host`, `path` and `verdict` from a mapping such as `{"example.com/de/": "block"}`."""
    rows = array(
        *(
            struct(*map(lit, (*_split_host_and_path(rule), verdict)))
            for rule, verdict in verdicts.items()
        )
    )
    return spark.range(1).select(
        inline(rows.cast("array<struct<host string, path string, verdict string>>"))
    )


def learn_url_rules(
    labelled_urls: DataFrame, pruning: PruningConfig = PruningConfig()
) -> AssociationRules:
    """Mine association rules from all distinct (`url`, `verdict`) pairs."""
    examples = labelled_urls.select("url", col("verdict").alias("label")).distinct()
    return AssociationRules.mine(
        examples.withColumn("tokens", url_tokens("url")), pruning
    )


def classify_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    learnt_rules: AssociationRules | None = None,
) -> DataFrame:
    """Classify each URL, adding or replacing `host`, `path`, `rule`, `verdict`, `learnt_rule` and `confidence`.

    A site rule matches its host and all subdomains by path prefix. The longest match takes precedence, with
    ties going to `block`. Unmatched URLs fall back to the best match in `learnt_rules`, which by default are
    mined from the URLs matched by site rules. URLs that match no rule are allowed, as are null URLs, whose
    host and path are empty. All rows are preserved, and each distinct URL is classified once using all of
    its tokens, regardless of length. Empty input produces empty output.
    """
    urls = _with_site_verdicts(pages, site_rules)
    learnt_rules = learnt_rules or learn_url_rules(urls)
    predictions = learnt_rules.best_matches(
        urls.filter("rule IS NULL").withColumn("tokens", url_tokens("url")), "key"
    )
    verdicts = urls.join(predictions, "key", "left").select(
        "key",
        "rule",
        coalesce("verdict", "label", lit(ALLOW)).alias("verdict"),
        array_join("antecedent", " ").alias("learnt_rule"),
        "confidence",
    )
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return join_lookup(parsed_pages, text_key("url"), materialize(verdicts))


def evaluate_learnt_rules(
    pages: DataFrame, site_rules: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Evaluate how well learnt rules generalize to unseen sites by holding out one in `num_folds` hosts.

    Only URLs matched by a site rule are used. For each verdict, returns the number of held-out URLs predicted to
    have it (`guessed`) and the `precision` of those predictions against the site rules.
    """
    labelled_urls = (
        _with_site_verdicts(pages, site_rules)
        .filter("rule IS NOT NULL")
        .withColumn("tokens", url_tokens("url"))
    )
    is_held_out = pmod(xxhash64(url_host("url")), lit(num_folds)) == 0
    predictions = learn_url_rules(labelled_urls.filter(~is_held_out)).best_matches(
        labelled_urls.filter(is_held_out), "key"
    )
    is_correct = (col("label") == col("verdict")).cast("int")
    metrics = (
        predictions.join(labelled_urls, "key")
        .groupBy("label")
        .agg(count("*"), avg(is_correct))
    )
    return metrics.toDF("verdict", "guessed", "precision")


def _with_site_verdicts(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its `key` and the matching site `rule` and `verdict` (null if unmatched)."""
    urls = pages.select(coalesce("url", lit("")).alias("url")).distinct()
    urls = materialize(urls.withColumn("key", text_key("url")))
    return materialize(urls.join(_match_longest_rules(urls, site_rules), "key", "left"))


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def _split_host_and_path(rule: str) -> tuple[str, str]:
    host, slash, rest = rule.partition("/")
    return host, slash + rest


def _match_longest_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` per matched `key`, using an equi-join on host suffix."""
    site_rules = materialize(
        site_rules.filter("host IS NOT NULL AND verdict IS NOT NULL").select(
            ascii_lower("host").alias("suffix"),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_host_labels = (
        site_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_host_labels + 1)
    ]
    exploded_urls = urls.select(
        "key", url_host("url").alias("host"), url_path("url").alias("path")
    ).select("key", "path", explode(array_distinct(array(*suffixes))).alias("suffix"))
    return (
        lookup_join(exploded_urls, site_rules, "suffix")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("suffix", "prefix"))
        .groupBy("key")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("longest"))
        .select("key", "longest.rule", "longest.verdict")
    )
