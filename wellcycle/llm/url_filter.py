"""Filter URLs with explicit rules, falling back to an empirical Bayes estimate of host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the rate of its registered domain, the
domain's on that of its public suffix, and the suffix's on that of the whole crawl. Prior strengths are estimated from
the labelled pages, so hosts with many labels rely on their own data and those with few shrink toward their domain.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.frames import stage
from wellcycle.llm.toxicity import fit_toxicity_model, score_toxicity
from wellcycle.llm.webpages import (
    extract_url_host,
    extract_url_path,
    extract_visible_text,
)
from wellcycle.scratch import scratch_scope

# (child, parent) pairs for each level of the hierarchy.
HIERARCHY_LEVELS = (("host", "domain"), ("domain", "suffix"), ("suffix", "crawl"))
# Prior strength as a pseudo-count of pages: the minimum, the default when it cannot be estimated, and the maximum.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0
# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
        "co.kr",
    ),
    *(
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
        "wordpress.com",
    ),
)


class UrlRule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.9,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``), given ``url_labels`` (``url``, ``bad``).

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_rate`` with posterior probability of at least ``confidence``.

    Returns one row per input row, including duplicates and null ids: ``page_id``, ``host``, ``path``, ``rule`` (its
    host and path, or null), ``verdict``, and the host's ``n_labelled``, ``bad_rate`` and ``bad_rate_low``. A URL that
    is null or lacks ``://`` has an empty host and path, and all such pages share the reputation of the empty host.
    URLs may be of any length. Extra columns are ignored, and empty input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    url_parts = pages.select(
        "page_id",
        extract_url_host("url").alias("host"),
        extract_url_path("url").alias("path"),
    )
    reputation = compute_host_reputation(
        url_parts.select("host"), url_labels, confidence, multi_label_suffixes
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        url_parts.join(reputation, "host")
        .withColumn("ruling", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruling.rule").alias("rule"),
            F.coalesce("ruling.verdict", reputation_verdict).alias("verdict"),
            "n_labelled",
            "bad_rate",
            "bad_rate_low",
        )
    )


def compute_host_reputation(
    hosts: DataFrame,
    url_labels: DataFrame,
    confidence: float = 0.9,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior bad-page rate for each ``host`` in ``hosts`` or ``url_labels`` (``url``, ``bad``).

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, the posterior mean ``bad_rate`` and ``bad_rate_low``, a
    lower bound that holds with probability of at least ``confidence``. Null labels are ignored. URLs are deduplicated
    and count as bad if any of their rows is bad. With no labels, every rate is 0.5.
    """
    # Drop nulls after the aggregation, because filtering earlier would evaluate a derived label twice.
    labelled = (
        url_labels.groupBy("url")
        .agg(F.max(F.col("bad").cast("int")).alias("bad"))
        .where("bad IS NOT NULL")
    )
    counts = labelled.select(
        extract_url_host("url").alias("host"), F.lit(1.0).alias("n"), "bad"
    )
    counts = counts.unionByName(hosts.selectExpr("host", "0D AS n", "0 AS bad"))
    nodes = counts.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("bad").cast("double").alias("bad")
    )
    nodes = _with_domain_hierarchy(nodes, multi_label_suffixes)
    ancestors = [parent for _, parent in HIERARCHY_LEVELS]
    with scratch_scope(hosts.sparkSession):
        levels = []
        for depth, (_, parent) in enumerate(HIERARCHY_LEVELS):
            nodes = stage(nodes, "reputation")
            strength = _estimate_prior_strength(nodes, parent)
            # Discount each child's counts so that the prior strength limits its contribution to the parent.
            discount = (strength + 1) / (strength + F.col("n"))
            nodes = nodes.withColumns(
                {"told_n": discount * F.col("n"), "told_bad": discount * F.col("bad")}
            )
            levels.append((nodes, strength))
            nodes = nodes.groupBy(*ancestors[depth:]).agg(
                F.sum("told_n").alias("n"), F.sum("told_bad").alias("bad")
            )
        posterior = nodes.selectExpr("crawl", "1 + bad AS alpha", "2 + n AS weight")
        for (_, parent), (nodes, strength) in zip(
            reversed(HIERARCHY_LEVELS), reversed(levels)
        ):
            parent_posterior = stage(
                posterior.select(parent, "alpha", "weight"), "reputation"
            )
            # Subtract the child's own contribution from its parent to avoid double counting.
            prior_mean = F.expr("(alpha - told_bad) / (weight - told_n)")
            posterior_cols = {
                "alpha": strength * prior_mean + F.col("bad"),
                "weight": strength + F.col("n"),
            }
            posterior = nodes.join(parent_posterior, parent).withColumns(posterior_cols)
        rate = F.col("alpha") / F.col("weight")
        reputation = posterior.select(
            "host",
            "domain",
            "suffix",
            F.col("n").cast("long").alias("n_labelled"),
            rate.alias("bad_rate"),
            beta_lower_bound(rate, F.col("weight"), confidence).alias("bad_rate_low"),
        )
        return stage(reputation, "host-reputation", outlive_scope=True)


def label_pages_by_content(
    pages: DataFrame, documents: DataFrame, labels: DataFrame, **fit_params: int
) -> DataFrame:
    """Label the pages (``url``, ``html``) of an unlabelled crawl by their content, returning ``url`` and ``bad``.

    Trains a classifier with ``fit_toxicity_model`` and ``fit_params`` to detect ``documents`` that ``labels`` marks as
    ``toxic`` or ``quality`` 0. A page is bad if its full visible text scores at least 0.5. Pages whose visible text is
    null or empty are dropped.
    """
    is_bad = F.greatest(F.col("toxic"), 1 - F.col("quality")).alias("toxic")
    model = fit_toxicity_model(documents, labels.select("doc_id", is_bad), **fit_params)
    visible_text = F.coalesce(
        F.btrim(extract_visible_text("html"), F.lit(" \t\r\n")), F.lit("")
    )
    # Explode an array of zero or one texts rather than filtering, so that the markup is stripped only once.
    text = F.explode(F.array_remove(F.array(visible_text), ""))
    scores = score_toxicity(
        pages.select(F.col("url").alias("doc_id"), text.alias("text")), model
    )
    return scores.selectExpr("doc_id AS url", "score >= 0.5 AS bad")


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Return a lower bound on a beta variable that holds with probability of at least ``confidence``.

    The distribution is given by its ``mean`` and ``concentration`` (``alpha + beta``). Uses the tighter of Cantelli's
    bound and the sub-Gaussian bound of Marchal and Arbel (2017).
    """
    cantelli = mean * (1 - mean) * (confidence / (1 - confidence))
    sub_gaussian = F.lit(-math.log1p(-confidence) / 2)
    return F.greatest(
        mean - F.sqrt(F.least(cantelli, sub_gaussian) / (concentration + 1)), F.lit(0.0)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching the ``host`` and ``path`` columns, or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add the ``domain``, ``suffix`` and ``crawl`` columns.

    User info, port and trailing dot are ignored. An IP address is treated as its own domain.
    """
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    labels = F.split(hostname, r"\.")
    is_ip = hostname.rlike(r"^([\d.]+|\[.*\])$")

    def last_labels(count: Column | int) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -F.lit(count))

    depths = {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    matched_depths = [
        F.when(
            (F.size(labels) >= depth) & last_labels(depth).isin(*multi_label_suffixes),
            depth,
        )
        for depth in depths
    ]
    depth = F.array_max(F.array(F.lit(1), *matched_depths))
    return hosts.withColumns(
        {
            "domain": F.when(is_ip, hostname).otherwise(last_labels(depth + 1)),
            "suffix": F.when(is_ip, "").otherwise(last_labels(depth)),
            "crawl": F.lit(0),
        }
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate ``alpha + beta`` of one level's prior by the method of moments.

    Greater overdispersion among sibling nodes gives a weaker prior.
    """
    group_stats = (
        nodes.where("n > 0")
        .groupBy(parent)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            F.expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n))").alias("variance"),
            F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n)").alias(
                "scatter"
            ),
            F.expr("sum(n) - sum(n * n) / sum(n)").alias("pages"),
        )
    )
    excess, max_excess = group_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (pages - freedom))"
    ).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_PRIOR
    correlation = min(
        max(excess / max_excess, 1 / (STRONGEST_PRIOR + 1)), 1 / (WEAKEST_PRIOR + 1)
    )
    return 1 / correlation - 1
