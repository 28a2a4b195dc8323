"""Apply allow and block rules to URLs and propagate the verdicts to aliases of the same page.

URLs connected by redirects or canonical links are aliases. A URL that matches a rule gets that rule's verdict.
Any other URL inherits from its aliases: an explicit allow takes precedence over a block, and the default is to
allow. The HTML is scanned once to extract links, and only URLs are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    max_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tillhouse.llm.columns import eval_once, lower_ascii, null_to_empty
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Comments, scripts and the body are matched only to skip them, since links there may be user-generated.
_HEAD_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|body\b.*|((?:link|meta)\s[^<>]*)>)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment. Empty if absent."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and the query or fragment. Empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _normalize_path(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. An empty path becomes ``/``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(^|/)(\.\.?)\z", "$1$2/"), "/"
    )
    return when(
        path.contains("/.") | (path == ""), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL, dropping its scheme, default port and fragment. Null if it has no host."""
    host = regexp_replace(url_host(url), r":(80|443)\z", "")
    query = regexp_extract(url, r"://[^?#]*(\?[^#]+)?", 1)
    return when(
        host != "",
        concat(lit("://"), host, eval_once(url_path(url), _normalize_path), query),
    )


def _resolve_link(base_url: Column, link: Column) -> Column:
    origin = concat(lit("://"), url_host(base_url))
    path = url_path(base_url)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .when(
            link.rlike("^[^#]"),
            concat(origin, regexp_replace(path, r"/[^/]*\z", ""), lit("/"), link),
        )
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract the normalized canonical link and meta refresh URLs from a page's head."""

    def extract_target_url(tag: Column) -> Column:
        def get_attribute(name: str) -> Column:
            value = regexp_extract(
                tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1
            )
            return replace(btrim(value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))

        refresh_url = regexp_extract(
            get_attribute("content"), r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", 1
        )
        link = when(
            get_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            get_attribute("href"),
        ).when(lower(get_attribute("http-equiv")) == "refresh", refresh_url)
        return eval_once(
            eval_once(link, lambda raw_link: _resolve_link(url, raw_link)),
            _normalize_url,
        )

    tags = array_remove(
        regexp_extract_all(null_to_empty(html), lit(_HEAD_TAG_PATTERN), 1), ""
    )
    return array_compact(transform(tags, extract_target_url))


def _rank_rules(rules_df: DataFrame) -> DataFrame:
    """Return one ``rule`` struct per ``domain`` and path ``prefix``. Greater structs take precedence."""
    host = lower_ascii(col("host"))
    path = null_to_empty("path")
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("A rule's verdict must be allow or block, not "), verdict)
    )
    rule = struct(
        (length(host) + length(path)).alias("length"),
        when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW)
        .otherwise(verdict_error)
        .alias("allows"),
        concat(host, path).alias("name"),
    )
    grouped_rules = rules_df.dropna(subset=["host", "verdict"]).groupBy(
        host.alias("domain"), path.alias("prefix")
    )
    return materialize(grouped_rules.agg(F.max(rule).alias("rule")))


def _find_best_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a rule, with its highest-precedence ``rule``.

    Each path is truncated only to the prefix lengths used by its domains' rules, and the prefixes are matched with
    an equi-join. This scales to any number of rules per domain, since they are never collected or scanned in turn.
    """
    ranked_df = _rank_rules(rules_df)
    lengths_df = materialize(
        ranked_df.select("domain", length("prefix").alias("length")).distinct()
    )
    max_labels = lengths_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(host: Column) -> Column:
        return array_distinct(
            array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
        )

    domains_df = urls_df.withColumn("path", url_path("url")).withColumn(
        "domain", explode(eval_once(url_host("url"), get_domain_suffixes))
    )
    candidates_df = lookup(domains_df, lengths_df, "domain").filter(
        col("length") <= length("path")
    )
    matched_df = lookup(
        candidates_df.withColumn("prefix", left("path", "length")),
        ranked_df,
        ["domain", "prefix"],
    )
    return materialize(matched_df.groupBy("url").agg(F.max("rule").alias("rule")))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    redirects_df: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, directly matched ``rule``, ``verdict`` and inherited ``alias_rule``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match wins, and ties resolve to allow. ``redirects_df`` is
    an optional crawler log of ``url`` and ``target`` pairs that supplements the links in the HTML. An alias applies
    even if no page has that URL.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null HTML declares no aliases.
    Rules with a null host or verdict and redirects with a null endpoint are skipped; a null rule path is treated as
    empty. Duplicate pages and null ids each produce a row, empty input produces none, and other columns are dropped.
    """
    url = col(url_col)
    parsed_df = materialize(
        pages_df.select(
            id_col,
            url_host(url),
            url_path(url),
            _normalize_url(url),
            extract_declared_aliases(url, col(html_col)),
        ).toDF("id", "host", "path", "node", "aliases")
    )
    edges_df = parsed_df.select("node", explode("aliases"))
    if redirects_df is not None:
        edges_df = edges_df.union(
            redirects_df.select(
                _normalize_url(col("url")), _normalize_url(col("target"))
            )
        )
    components_df = connected_components(edges_df.toDF("a", "b"))
    # Direct matches use the raw URL. The normalized URL, without default port or dot segments, counts as an alias.
    parsed_df = parsed_df.withColumn("written", concat(lit("://"), "host", "path"))
    urls_df = parsed_df.select(
        explode(array_distinct(array("written", "node"))).alias("url")
    ).union(components_df.select("node"))
    # This table and the alias table grow with the page count, so use sort-merge joins and never broadcast them.
    matched_df = (
        _find_best_rules(urls_df, rules_df)
        .withColumnRenamed("url", "node")
        .hint("merge")
    )

    preferred_rule = max_by("rule", struct("rule.allows", "rule"))
    component_rules_df = (
        components_df.join(matched_df, "node")
        .groupBy("component")
        .agg(preferred_rule.alias("inherited"))
    )
    aliases_df = lookup(components_df, component_rules_df, "component").join(
        matched_df, "node", "full"
    )
    aliases_df = materialize(
        aliases_df.select("node", coalesce("rule", "inherited").alias("alias"))
    ).hint("merge")
    classified_df = lookup(
        lookup(parsed_df, matched_df.toDF("written", "own"), "written", "left"),
        aliases_df,
        "node",
        "left",
    )
    classified_df = classified_df.withColumn("alias", when(isnull("own"), col("alias")))
    return classified_df.select(
        col("id").alias(id_col),
        "host",
        "path",
        col("own.name").alias("rule"),
        when(~coalesce("own.allows", "alias.allows"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
        col("alias.name").alias("alias_rule"),
    )
