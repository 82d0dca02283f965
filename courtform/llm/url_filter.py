"""Allow or block web pages using URL rules and host reputation in the link graph.

A small rule set classifies the URLs it matches. Hosts that are mostly allowed or mostly blocked become
the seeds from which ``host_graph`` propagates trust and distrust, and those scores classify all other pages.
Computing the scores shuffles only URLs and distinct host pairs, never page HTML.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from courtform.llm.documents import unique_column_name
from courtform.llm.host_graph import propagate_trust
from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# A host is blocked if its distrust exceeds its trust by at least this much. A seed has a base score of 1.
THRESHOLD = 0.05


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_URL_PATTERN = "://([^/?#]*+)([^?#]*+)"
# Comments and scripts are matched only to skip them. The group captures anchor tags that may contain a host.
_LINK_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<a\s(?=[^<>]*?//)[^<>]*+)"
)
_HREF_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^\s"']*+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w\s]*?\b(?:nofollow|ugc|sponsored)\b"""


def extract_host(url: Column) -> Column:
    """Extract the authority between the first ``://`` and the path, lowercasing A-Z. Empty if the URL has none."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def _normalize_host(host: Column) -> Column:
    """Normalize a host for the link graph by stripping the user info, port and trailing dot."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules take precedence in a tie."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    rules_by_precedence = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return coalesce(
        *map(match_rule, rules_by_precedence),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _count_verdicts_by_site(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Count total, allowed and blocked URLs, grouped by the normalized host of ``url`` and all other columns."""
    group_cols = urls.drop("url").columns
    parsed_df = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_url_path(col("url"))}
    )
    classified_df = parsed_df.withColumn(
        "verdict", longest_matching_rule(col("host"), col("path"), rules)["verdict"]
    )
    verdict_counts = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in (ALLOW, BLOCK)
    ]
    return classified_df.groupBy(
        *group_cols, _normalize_host(col("host")).alias("site")
    ).agg(count("*").alias("addresses"), *verdict_counts)


def extract_outgoing_links(pages: DataFrame) -> DataFrame:
    """Return the normalized ``source`` host and target ``url`` for each link in ``html`` that includes a host.

    Links in comments or scripts, and links marked nofollow, ugc or sponsored, are excluded.
    """
    anchor_tags = pages.select(
        "url",
        explode(
            array_remove(regexp_extract_all("html", lit(_LINK_TAG_PATTERN), 1), "")
        ),
    )
    return anchor_tags.filter(
        col("col").rlike(_HREF_PATTERN) & ~col("col").rlike(_NOFOLLOW_PATTERN)
    ).select(
        _normalize_host(extract_host(col("url"))).alias("source"),
        concat(lit("https://"), regexp_extract("col", _HREF_PATTERN, 1)).alias("url"),
    )


def _select_seed_sites(
    page_counts: DataFrame, link_counts: DataFrame, explicit_seeds: DataFrame | None
) -> DataFrame:
    """Return each seed's ``site`` and ``trusted`` flag. Precedence: explicit seeds, crawled pages, then inbound links."""
    majority_threshold = F.sum("addresses") / 2
    majority_vote = when(F.sum(ALLOW) > majority_threshold, True).when(
        F.sum(BLOCK) > majority_threshold, False
    )
    candidate_dfs = [
        counts_df.groupBy("site").agg(
            lit(rank).alias("rank"), majority_vote.alias("trusted")
        )
        for rank, counts_df in enumerate([page_counts, link_counts], start=1)
    ]
    if explicit_seeds is not None:
        site = _normalize_host(translate("host", ascii_uppercase, ascii_lowercase))
        is_trusted = col("verdict") == ALLOW
        valid_seeds = explicit_seeds.filter(col("verdict").isin(ALLOW, BLOCK))
        candidate_dfs.append(
            valid_seeds.select(
                site.alias("site"), lit(0).alias("rank"), is_trusted.alias("trusted")
            )
        )
    resolved_df = (
        union_all(candidate_dfs)
        .groupBy("site")
        .agg(F.min(struct("rank", "trusted"))["trusted"].alias("trusted"))
    )
    return resolved_df.filter("site != '' AND trusted IS NOT NULL")


def classify_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    explicit_seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    **propagation_kwargs,
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``verdict`` for every ``host`` that is a seed or is reached from one.

    A host becomes a seed with a fixed verdict if the rules assign that verdict to more than half of its
    pages or, if it has no pages, of its inbound links. Large lists of additional seeds can be passed as
    ``explicit_seeds``, with ``host`` and ``verdict`` columns; a host listed with both verdicts is blocked.
    ``propagation_kwargs`` are forwarded to ``host_graph.propagate_trust``. Pages without a host or HTML
    contribute no links, and duplicate links count once.
    """
    links = materialize(
        _count_verdicts_by_site(extract_outgoing_links(pages), rules).filter(
            "source != '' AND site != ''"
        )
    )
    seeds = materialize(
        _select_seed_sites(
            _count_verdicts_by_site(pages.select("url"), rules), links, explicit_seeds
        ).withColumnRenamed("site", "host")
    )
    scores = propagate_trust(
        links.withColumnRenamed("site", "target"), seeds, **propagation_kwargs
    )
    is_allowed = coalesce("trusted", col("distrust") - col("trust") < threshold)
    verdict = when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict")
    return materialize(
        scores.join(seeds, "host", "left").select(*scores.columns, verdict)
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], hosts: DataFrame | None = None
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    The verdict comes from the matching rule and falls back to ``hosts``, which defaults to running
    ``classify_hosts`` on these pages. Pages with neither are allowed, as are pages whose ``url`` is null
    or has no host. URLs and pages are never truncated. Duplicate rows are preserved, empty input returns
    no rows, and other columns are preserved unless their name collides with one of the six output columns.
    """
    hosts = classify_hosts(pages, rules) if hosts is None else hosts
    site_col = unique_column_name(pages, "site")
    host_info_col = unique_column_name(pages, "known")
    parsed_df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_url_path(col("url"))}
    )
    lookup_df = hosts.select(
        col("host").alias(site_col),
        struct("trust", "distrust", "verdict").alias(host_info_col),
    )
    rule = longest_matching_rule(col("host"), col("path"), rules)
    output_columns = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], col(host_info_col)["verdict"], lit(ALLOW)),
        **{
            score_col: coalesce(col(host_info_col)[score_col], lit(0.0))
            for score_col in ("trust", "distrust")
        },
    }
    return (
        join_lookup(
            parsed_df.withColumn(site_col, _normalize_host(col("host"))),
            lookup_df,
            site_col,
        )
        .withColumns(output_columns)
        .drop(site_col, host_info_col)
    )
