"""URL allowlist and blocklist filtering, with blocks propagated to a page's aliases.

Rules apply directly to the URLs they match. Redirects and canonical links group URLs into connected
components of aliases, and a URL that matches no rule inherits the decision of its component.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.llm.expressions import ascii_lower, digest, text_or_empty
from pointfold.llm.urls import extract_aliases, extract_host, normalize_url, path_of
from pointfold.operators.components import connected_components
from pointfold.operators.layout import lookup_join, salted_join
from pointfold.workspace import drop_materialized, materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """``(action, host, path)`` from rules written like ``example.com/en/``."""

    def parse_rules(action: str, rules: Sequence[str]) -> DataFrame:
        raw_rules = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(rules)).cast("array<string>"))
        )
        host, path = (
            F.regexp_extract("col", "(?s)([^/]*)(.*)", group) for group in (1, 2)
        )
        return raw_rules.select(
            F.lit(action).alias("action"), host.alias("host"), path.alias("path")
        )

    return parse_rules(ALLOW, allow).union(parse_rules(BLOCK, block))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    key: str = "page_id",
) -> DataFrame:
    """Return ``(key, host, path, rule, verdict, alias_rule)`` for every row of ``pages`` (key, url, html).

    A rule ``(action, host, path)`` matches URLs on its host or any subdomain by path prefix. The longest
    match becomes the URL's ``rule`` and determines the ``verdict``; allow takes precedence on ties. The
    rule table can be of any size.

    URLs are aliases if they normalize to the same value or are connected by any chain of canonical links,
    meta refresh tags and ``redirects`` (two URL columns), including through URLs that were never fetched.
    An unmatched URL is blocked if a rule blocks one of its aliases and no rule allows any; ``alias_rule``
    is the rule behind that decision. All other unmatched URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null HTML
    contributes no links. Duplicate rows and null keys are evaluated normally, and extra columns are ignored.
    A rule with no host or an invalid action raises ``ValueError``; a rule with no path matches every path.
    """
    rules, max_depth = _validate_rules(rules)
    targets = extract_aliases(F.col("url"), F.col("html")).alias("targets")
    row_id = F.monotonically_increasing_id().alias("row_id")
    fetched = materialize(
        pages.select(row_id, F.col(key).alias("page"), "url", targets)
    )
    links = fetched.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects)

    linked_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    urls = fetched.drop("targets").unionByName(linked_urls, allowMissingColumns=True)
    with_rules = materialize(
        _with_longest_rule(urls, rules, max_depth).withColumn(
            "node", _url_node_id(F.col("url"))
        )
    )

    components = connected_components(
        links.select(_url_node_id(F.col("url")), _url_node_id(F.col("target")))
    )
    component_id = F.coalesce(
        "component", "node", digest(F.col("row_id").cast("string"))
    )
    labeled = materialize(
        salted_join(with_rules, components, ["node"], "left").withColumn(
            "component", component_id
        )
    )
    decisions = materialize(_resolve_alias_rules(labeled))
    drop_materialized(fetched, with_rules)

    with_decisions = salted_join(
        labeled.filter(F.col("row_id").isNotNull()),
        decisions,
        ["component"],
        "left",
        "size",
    )
    return with_decisions.select(
        F.col("page").alias(key),
        extract_host(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("action", "decision.action", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("decision.rule")).alias("alias_rule"),
    )


def _url_node_id(url: Column) -> Column:
    return digest(normalize_url(url))


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate the rules and return them as ``(action, domain, prefix)``, with the maximum domain label count."""
    domain = ascii_lower(text_or_empty("host")).alias("domain")
    rules = rules.select("action", domain, text_or_empty("path").alias("prefix"))
    is_invalid = (F.col("domain") == "") | ~text_or_empty("action").isin(ALLOW, BLOCK)
    n_invalid, max_depth = rules.agg(
        F.count_if(is_invalid), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host or an action of {ALLOW!r} or {BLOCK!r}"
        )
    return rules, max_depth or 1


def _with_longest_rule(urls: DataFrame, rules: DataFrame, max_depth: int) -> DataFrame:
    """Add the longest matching rule and its action to each URL.

    URLs are expanded by parent domain and by that domain's rule prefix lengths, so both joins are equi-joins.
    """
    parent_domains = F.transform(
        F.sequence(F.lit(1), F.lit(max_depth)),
        lambda n_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        ),
    )
    hosts = urls.withColumn("host", extract_host(F.col("url")))
    domains = hosts.withColumn("domain", F.explode(F.array_distinct(parent_domains)))
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    prefixes = lookup_join(domains, prefix_lengths, ["domain"], "left")
    prefixes = prefixes.withColumn(
        "prefix", F.left(path_of(F.col("url")), F.col("length"))
    )
    matches = lookup_join(prefixes, rules, ["domain", "prefix"], "left")

    rule = F.concat("domain", "prefix")
    sort_key = F.when(
        F.col("action").isNotNull(),
        F.struct(-F.length(rule), "action", rule.alias("rule")),
    )
    best_matches = matches.groupBy(urls.columns).agg(F.min(sort_key).alias("best"))
    return best_matches.select(*urls.columns, "best.action", "best.rule")


def _resolve_alias_rules(urls: DataFrame) -> DataFrame:
    """Select the first rule for each component with both matched and unmatched URLs. Allow sorts before block."""
    decision = F.min(
        F.when(F.col("rule").isNotNull(), F.struct("action", "rule"))
    ).alias("decision")
    components = urls.groupBy("component").agg(
        decision, F.count("*").alias("size"), F.count("rule").alias("n_ruled")
    )
    return components.filter(F.col("n_ruled").between(1, F.col("size") - 1)).drop(
        "n_ruled"
    )
