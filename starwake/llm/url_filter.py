"""Rule-based URL filtering that propagates blocks to a page's aliases through redirects and canonical links."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    every,
    explode,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from starwake.llm.columns import bind
from starwake.llm.components import connected_components
from starwake.operators.joins import BROADCAST_ROWS, lookup_join
from starwake.session import scratch_table, create_small_dataframe, temporary_tables

# Capture groups: host, path, query.
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)="

# Comments and scripts also match, with an empty capture group, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH = (
    r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?+["']?([^\s"']+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the host (from the first ``://`` to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, default port, fragment and tracking parameters."""
    host = regexp_replace(extract_host(url), r":(80|443)\z", "")
    path = regexp_replace(extract_path(url), r"\A\z", "/")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(array_join(params, "&"), r"\A(?!\z)", "?")
    return when(host != "", concat(host, path, query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(link: Column, base: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL. Returns null for links such as ``mailto:``."""
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    path, suffix = (
        regexp_extract(link, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)\A(.*)/", 1), lit("/"))
    full_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(
            link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"),
            when(link.rlike(r"\A[^:]*://"), link),
        )
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base),
                _remove_dot_segments(full_path),
                suffix,
            )
        )
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""
    links = transform(
        regexp_extract_all(html, lit(_LINK_OR_META_TAG), 1),
        lambda tag: concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        ),
    )
    unescaped = transform(
        array_remove(links, ""), lambda link: replace(link, lit("&amp;"), lit("&"))
    )
    return array_compact(transform(unescaped, lambda link: resolve_url(link, url)))


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    Runs one join per distinct label count among the rules' hosts, so the cost per URL does not grow with the number
    of rules. Up to ``BROADCAST_ROWS`` rules are broadcast. Larger rule sets use a sort-merge join, where Spark splits
    the partitions of skewed hosts.
    """
    join_hint = "broadcast" if len(rules) <= BROADCAST_ROWS else "merge"
    rules_by_host: dict[str, list[dict]] = {}
    for rule in rules:
        name = rule.host.lower() + rule.path
        entry = {
            "length": len(name),
            "allows": rule.verdict == "allow",
            "rule": name,
            "prefix": rule.path,
        }
        rules_by_host.setdefault(rule.host.lower(), []).append(entry)
    schema = "array<struct<length: int, allows: boolean, rule: string, prefix: string>>"
    url = col("url")
    result = urls.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "fitting": array().cast(schema),
        }
    )
    for dot_count in sorted({host.count(".") for host in rules_by_host}):
        hosts = [
            item for item in rules_by_host.items() if item[0].count(".") == dot_count
        ]
        lookup = create_small_dataframe(
            urls.sparkSession, hosts, f"suffix string, entries {schema}"
        ).hint(join_hint)
        path_matches = F.filter(
            "entries", lambda entry: col("path").startswith(entry["prefix"])
        )
        result = (
            result.join(
                lookup,
                substring_index("host", ".", -dot_count - 1) == col("suffix"),
                "left",
            )
            .withColumn("fitting", coalesce(concat("fitting", path_matches), "fitting"))
            .drop("suffix", "entries")
        )
    best_match = array_max("fitting")
    verdict = bind(
        best_match["allows"],
        lambda allows: when(allows, "allow").when(~allows, "block"),
    )
    return result.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        "fitting"
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest matching rule sets the verdict, and allow wins ties. A URL with no matching rule inherits from its
    aliases: all URLs connected to it by canonical links, meta refresh tags and the crawler's ``redirects`` (``url``,
    ``target``), whether or not they were crawled. It is blocked if a rule blocks any alias and no rule allows one.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` (the group's representative
    URL) and ``inherited_rule`` (the rule that caused an inherited block). A URL that is null or lacks ``://`` has an
    empty host and path and no aliases, and is allowed. Null or empty HTML yields no links, and long HTML is not
    truncated. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    url = col("url")
    with temporary_tables(pages.sparkSession) as materialize:
        targets = extract_declared_aliases(url, col("html")).alias("targets")
        evaluated = materialize(
            _with_matching_rule(
                pages.select(
                    "page_id", "url", normalize_url(url).alias("node"), targets
                ),
                rules,
            )
        )
        links = evaluated.select("url", explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        edges = links.select(
            normalize_url(url).alias("source"),
            normalize_url(col("target")).alias("target"),
        )
        components = connected_components(materialize(edges), materialize)

        endpoints = links.select(
            explode(array("url", "target")).alias("url")
        ).withColumn("node", normalize_url(url))
        columns = ["node", "rule", "verdict"]
        verdicts = (
            evaluated.select(columns)
            .union(materialize(_with_matching_rule(endpoints, rules).select(columns)))
            .dropna()
            .distinct()
        )
        blocked_components = materialize(
            verdicts.join(components, "node")
            .groupBy("component")
            .agg(
                every(col("verdict") == "block").alias("blocked"),
                F.min("rule").alias("group_rule"),
            )
            .filter("blocked")
        )

        with_component = lookup_join(evaluated, components, ["node"], ["page_id"])
        classified = lookup_join(
            with_component, blocked_components, ["component"], ["page_id"]
        ).withColumns(
            {
                "verdict": coalesce(
                    "verdict", when(col("blocked"), "block"), lit("allow")
                ),
                "alias_group": coalesce("component", "node"),
                "inherited_rule": when(isnull("rule"), col("group_rule")),
            }
        )
        return scratch_table(
            classified.select(
                "page_id",
                "url",
                "host",
                "path",
                "rule",
                "verdict",
                "alias_group",
                "inherited_rule",
            )
        )
