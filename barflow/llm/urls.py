"""URL allow/block rules that propagate blocks to a page's aliases, implemented with Spark SQL functions only.

Redirects and canonical links indicate that two URLs refer to the same page. Each connected component of these edges
is an alias group. If one member is blocked, so is every other member that is not explicitly allowed by a rule.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from barflow.llm.components import connected_components
from barflow.llm.joins import lookup_join, unique_column_name
from barflow.llm.scratch import Scratch, keep

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match HTML comments and scripts so that any tags inside them are skipped.
_LINK_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""


def host_of(url: Column) -> Column:
    """Extract the host from a URL, lowercasing ASCII letters.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or end of string. It is empty without ``://``.
    """
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return _url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment."""
    return concat(host_of(url), path_of(url), _url_part(url, 3))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a short list of (``action``, ``host``, ``path``) rules. Prefer files for long lists."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(inline(rows))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html``.

    Returns the page's ``url`` as ``source`` and the absolute link URL as ``target``.
    """
    tags = pages.select(
        "url",
        explode_outer(regexp_extract_all("html", lit(_LINK_TAGS), 1)).alias("tag"),
    )
    is_canonical = col("tag").ilike("link%") & _extract_attribute("rel").rlike(
        r"(?i)(?:^|\s)canonical(?:\s|$)"
    )
    is_refresh = col("tag").ilike("meta%") & _extract_attribute("http-equiv").ilike(
        "refresh"
    )
    redirect = regexp_extract(_extract_attribute("content"), _REFRESH_TARGET, 1)
    link = when(is_canonical, _extract_attribute("href")).when(is_refresh, redirect)
    link = btrim(replace(link, lit("&amp;"), lit("&")), lit(string.whitespace))
    links = tags.select("url", link.alias("link")).where(col("link") != "")
    return links.select(
        col("url").alias("source"), _resolve(col("url"), col("link")).alias("target")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, edges: DataFrame) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` columns for each ``url``.

    A rule (``action``, ``host``, ``path``) matches URLs on its host and all subdomains by path prefix. The longest
    match wins, with ties going to allow rules and then to the longer host. Rules with a null host or an unknown action
    are ignored, and a null path matches every path. ``edges`` holds absolute ``source`` and ``target`` URLs from
    ``extract_page_links`` or a crawler's redirect log; neither has to appear in ``pages``.

    A URL that matches a rule gets that rule's verdict. An unmatched URL is blocked if a rule blocks any of its
    aliases, and ``blocked_by`` is the first such alias in sort order. Allow verdicts do not propagate, so a page cannot
    bypass a block by declaring an allowed page as canonical. URLs that are null or lack a host have empty parts and no
    aliases, and are allowed. All input rows are preserved.
    """
    with Scratch() as scratch:
        has_hosts = (host_of(col("source")) != "") & (host_of(col("target")) != "")
        valid_edges = scratch.store(edges.select("source", "target")).where(has_hosts)
        valid_edges = valid_edges.select(
            normalize_url(col("source")), normalize_url(col("target"))
        )
        aliases = scratch.store(
            connected_components(valid_edges, scratch).toDF("address", "component")
        )
        addresses = pages.select(normalize_url(col("url")).alias("address")).union(
            aliases.select("address")
        )
        matched = scratch.store(
            _match_best_rules(scratch.store(addresses.distinct()), rules, scratch)
        )

        blocked = aliases.join(matched.where(col("verdict") == BLOCK), "address")
        blockers = scratch.store(
            blocked.groupBy("component").agg(F.min("address").alias("blocked_by"))
        )
        inherited = lookup_join(aliases, blockers, ["component"], col("address")).join(
            matched, "address", "left_anti"
        )
        inherited = inherited.select(
            "address", lit(BLOCK).alias("verdict"), "blocked_by"
        )
        join_key = unique_column_name()
        verdicts = keep(
            matched.unionByName(inherited, allowMissingColumns=True).withColumnRenamed(
                "address", join_key
            )
        )

    url = col("url")
    url_columns = {
        "host": host_of(url),
        "path": path_of(url),
        join_key: normalize_url(url),
    }
    parsed = pages.drop(*verdicts.columns).withColumns(url_columns)
    # Salt the join with row IDs to reduce skew from frequently fetched URLs.
    joined = lookup_join(
        parsed,
        verdicts,
        [join_key],
        col("page_id") if "page_id" in pages.columns else url,
        "left",
    )
    return joined.drop(join_key).withColumn("verdict", coalesce("verdict", lit(ALLOW)))


def _match_best_rules(
    addresses: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the highest-priority matching rule for each address using only equi-joins.

    Join on host suffix to get the rules' path lengths, then join on the path prefix of each length to get the rule.
    """
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.where(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules = rules.groupBy(
        host.alias("suffix"), coalesce("path", lit("")).alias("prefix")
    )
    rules = scratch.store(rules.agg(bool_or(col("action") == ALLOW).alias("allows")))
    lengths = scratch.store(
        rules.groupBy("suffix").agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    url = concat(lit("://"), "address")
    parsed = addresses.select(
        "address", host_of(url).alias("host"), path_of(url).alias("path")
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = lookup_join(
        parsed.withColumn("suffix", explode(suffixes)),
        lengths,
        ["suffix"],
        col("address"),
    )
    prefixes = candidates.select("*", explode("lengths").alias("length")).where(
        col("length") <= length("path")
    )
    prefixes = prefixes.select(
        "address", "suffix", left("path", "length").alias("prefix")
    )

    rule = concat("suffix", "prefix")
    verdict = when(col("allows"), ALLOW).otherwise(BLOCK)
    priority = struct(
        length(rule),
        "allows",
        length("suffix"),
        rule.alias("rule"),
        verdict.alias("verdict"),
    )
    matches = lookup_join(prefixes, rules, ["suffix", "prefix"], col("address"))
    return (
        matches.groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def _extract_attribute(name: str) -> Column:
    value = regexp_extract("tag", rf"""(?is)\s{name}\s*+=\s*+("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, "^[\"']", "")


def _resolve(base_url: Column, link: Column) -> Column:
    """Resolve a link to an absolute URL according to RFC 3986."""
    scheme = substring_index(base_url, "://", 1)
    link_path, query_and_fragment = regexp_extract(link, "^[^?#]*", 0), regexp_extract(
        link, "(?s)[?#].*", 0
    )
    base_dir = regexp_extract(
        concat(lit("/"), substr(path_of(base_url), lit(2))), "(?s)^.*/", 0
    )
    merged_path = when(link_path == "", path_of(base_url)).otherwise(
        concat(base_dir, link_path)
    )
    path = when(link.startswith("/"), link_path).otherwise(merged_path)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, lit(":"), link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            concat(
                scheme,
                lit("://"),
                host_of(base_url),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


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
