"""Filter URLs by explicit rules and host reputation, using only Spark SQL.

A host's good-page rate is uncertain when few of its pages are labelled, so the model uses
hierarchical beta priors: a host's prior is centred on its registered domain's rate, a domain's on
its public suffix's rate, and a suffix's on the global rate. Each level's prior strength is
estimated from the variance among its members (empirical Bayes). The verdict is based on a credible
bound of the host's posterior.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    to_json,
    when,
)

from fleetpulse.functions.text import ascii_lower
from fleetpulse.llm.frames import with_passthrough_columns, restore_passthrough_columns
from fleetpulse.operators.skew import salted_join
from fleetpulse.session import staged

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
    ),
    *(
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "github.io",
        "gov.uk",
        "org.uk",
    ),
)

# Prior strength is a pseudo-count: the equivalent number of labelled pages.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1000.0

# Cap each member's weight in its parent's aggregate at this many pages, so that one large host
# cannot dominate its domain.
_CAPPED_WEIGHT_SQL = "least(labelled, 20)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Blocks a host if its good-page rate is below `min_good` with the given `confidence`.

    A `strict` policy instead allows a host only if its rate reaches `min_good` with that confidence.
    """

    min_good: float = 0.5
    confidence: float = 0.95
    strict: bool = False


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text between the first `://` and `/`, `?` or `#`, or ""."""
    return ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Return the URL path without the query or fragment, or an empty string if there is none."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot, which do not affect host identity."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain(host: Column, suffixes: Sequence[str]) -> Column:
    """Return the longest public suffix plus one label. An IP address is its own domain."""
    domain = substring_index(host, ".", -2)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_suffix = substring_index(host, ".", -num_labels).isin(*suffixes)
        domain = when(
            has_suffix, substring_index(host, ".", -num_labels - 1)
        ).otherwise(domain)
    return when(_is_ip_address(host), host).otherwise(domain)


def _extract_suffix(domain: Column) -> Column:
    """Return the domain without its first label. All IP addresses share the empty suffix."""
    return when(_is_ip_address(domain), "").otherwise(
        regexp_replace(domain, r"\A[^.]*\.?", "")
    )


def _is_ip_address(host: Column) -> Column:
    return host.rlike(r"\A(\[|[\d.]+\z)")


def _aggregate_to_parent(counts_df: DataFrame, parent: Column) -> DataFrame:
    """Aggregate counts one level up, adding each group's member counts and its own `parent`."""
    level_df = counts_df.groupBy(col("parent").alias("name")).agg(
        expr(f"sum({_CAPPED_WEIGHT_SQL}) AS labelled"),
        expr(f"sum({_CAPPED_WEIGHT_SQL} * good / greatest(labelled, 1)) AS good"),
        count("*").alias("members"),
        count_if(col("labelled") > 0).alias("labelled_members"),
    )
    return staged(level_df.withColumn("parent", parent))


def _estimate_prior_strength(level_df: DataFrame) -> float:
    """Estimate a level's beta prior strength from its overdispersion, by the method of moments.

    With intraclass correlation r, the variance of a member's good-page count exceeds the binomial
    variance by a factor of 1 + (labelled - 1) r, and the prior strength is 1 / r - 1. Members
    without labelled siblings cannot differ from their parent and are excluded.
    """
    variance = "prior * (1 - prior)"
    excess_variance = f"sum({_CAPPED_WEIGHT_SQL} * (pow(good / labelled - prior, 2) - {variance} / labelled))"
    correlation = f"try_divide({excess_variance}, sum({_CAPPED_WEIGHT_SQL} * {variance} * (1 - 1 / labelled)))"
    eligible_df = level_df.filter("labelled > 1 AND siblings > 0")
    estimate = eligible_df.selectExpr(correlation).first()[0]
    if estimate is None:
        return _MIN_PRIOR_STRENGTH
    return max(
        _MIN_PRIOR_STRENGTH, 1 / max(estimate, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1
    )


def _with_posterior(level_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Add the posterior mean good-page rate (`share`) and effective sample size (`evidence`)."""
    priors_df = parents_df.selectExpr(
        "name AS parent",
        "share AS prior",
        "labelled_members - 1 AS siblings",
        "members",
    )
    level_df = staged(salted_join(level_df, priors_df, "parent", "name"))
    prior_strength = _estimate_prior_strength(level_df)
    sample_size = col("labelled") + prior_strength
    mean = (col("good") + prior_strength * col("prior")) / sample_size
    return level_df.withColumns({"share": mean, "evidence": sample_size})


def _posterior_quantile(
    mean: Column, sample_size: Column, probability: float
) -> Column:
    """Approximate a beta posterior quantile with the Wilson score bound, which stays in [0, 1]."""
    z = NormalDist().inv_cdf(probability)
    margin = z * sqrt(sample_size * mean * (1 - mean) + z * z / 4)
    return (sample_size * mean + z * z / 2 + margin) / (sample_size + z * z)


def compute_host_reputations(
    pages_df: DataFrame,
    labels_df: DataFrame,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return the posterior of each host (`site`) in `pages_df` (url) or `labels_df` (url, good).

    `members` is the host's row count in `pages_df`. Every row of `labels_df` with a non-null `good`
    counts as an observation.
    """
    labelled_df = labels_df.filter("good IS NOT NULL")
    urls_df = pages_df.selectExpr(
        "url", "1 AS members", "0 AS labelled", "0 AS good"
    ).union(labelled_df.selectExpr("url", "0", "1", "CAST(good AS INT)"))
    hosts_df = staged(
        urls_df.groupBy(_normalize_host(extract_host("url")).alias("name"))
        .agg(*(F.sum(name).alias(name) for name in ("members", "labelled", "good")))
        .withColumn("parent", _extract_domain(col("name"), suffixes))
    )
    domains_df = _aggregate_to_parent(hosts_df, _extract_suffix(col("name")))
    suffixes_df = _aggregate_to_parent(domains_df, lit(""))
    posterior_df = _aggregate_to_parent(suffixes_df, lit("")).withColumn(
        "share", expr("(good + 1) / (labelled + 2)")
    )
    for level_df in (suffixes_df, domains_df, hosts_df):
        posterior_df = _with_posterior(level_df, posterior_df)
    return posterior_df.selectExpr(
        "name AS site",
        "parent AS domain",
        "members",
        "labelled",
        "good",
        "share",
        "evidence",
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules win ties."""
    matches = [
        when(
            host.rlike(rf"(\A|\.){re.escape(rule.host)}\z")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def with_url_verdicts(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `domain`, `reputation` and `bound` to rows with `url`.

    The verdict comes from the longest matching rule, falling back to the host's credible `bound`.
    All rows are preserved, including duplicates. URLs that are null or lack `://` share the empty
    host. An unlabelled host inherits its domain's reputation; with no labels at all, every host's
    reputation is 0.5.
    """
    probability = 1 - policy.confidence if policy.strict else policy.confidence
    reputations_df = compute_host_reputations(pages_df, labels_df, suffixes).select(
        *("site", "domain", "members", "share"),
        _posterior_quantile(col("share"), col("evidence"), probability).alias("bound"),
    )
    host, path = col("host"), col("path")
    parsed_df = with_passthrough_columns(
        pages_df, extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    row_json = to_json(struct("*"))
    scored_df = salted_join(
        parsed_df.withColumn("site", _normalize_host(host)),
        reputations_df,
        "site",
        row_json,
    )
    rule = _match_longest_rule(host, path, rules)
    reputation_verdict = when(col("bound") < policy.min_good, "block").otherwise(
        "allow"
    )
    return restore_passthrough_columns(
        scored_df,
        host=host,
        path=path,
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], reputation_verdict),
        domain=col("domain"),
        reputation=F.round("share", 9),
        bound=F.round("bound", 9),
    )
