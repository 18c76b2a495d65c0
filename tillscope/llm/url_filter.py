"""Apply URL allow and block rules to web pages, and propagate blocks to aliases of blocked URLs.

Redirects and canonical links indicate that two addresses (normalized URLs) serve the same content. Their connected
components form equivalence classes, and a block on one member propagates to every member that no rule explicitly
allows. The implementation uses only DataFrame expressions, joins and aggregations.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillscope.llm.components import connected_components
from tillscope.operators.salting import SaltedGroups
from tillscope.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Rules are broadcast if their estimated size (text plus per-rule overhead) is within this limit, otherwise shuffled.
MAX_BROADCAST_BYTES = 64 * 2**20
_RULE_OVERHEAD_BYTES = 100

# Captures the host, path and query of an address (a URL without its scheme).
_URL_PARTS_PATTERN = r"([^/?#]*)([^?#]*)([^#]*)"

# Captures link and meta tags. Comments and scripts are matched only so that their contents are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_CANONICAL_TAG_PATTERN = r"""(?is)^<link\b.*\srel\s*=\s*(?:["'][^"']*\b)?canonical\b"""
_REFRESH_TAG_PATTERN = r"""(?is)^<meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s>]*)"""
)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, f"://{_URL_PARTS_PATTERN}", group), lit(""))


def _extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    return _lower_ascii(_extract_url_part(url, 1)).alias("host"), _extract_url_part(
        url, 2
    ).alias("path")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _normalize_url(url: Column | str) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment. Return null if it has no host."""
    host, path = _extract_host_and_path(url)
    return when(
        host != "", concat(host, _remove_dot_segments(path), _extract_url_part(url, 3))
    )


def _resolve_url(target: Column) -> Column:
    """Resolve a link against the ``host`` and ``path`` columns. Empty, fragment-only and non-HTTP links yield null."""
    origin = concat(lit("http://"), "host")
    base_path = coalesce(
        nullif(regexp_extract("path", "(?s)^.*/", 0), lit("")), lit("/")
    )
    return (
        when(target.rlike("(?i)^https?://"), target)
        .when(target.rlike(r"(?i)^([a-z][a-z\d+.-]*:|#|\z)"), lit(None))
        .when(target.startswith("//"), concat(lit("http:"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, "path", target))
        .otherwise(concat(origin, base_path, target))
    )


def _extract_alias_targets(html_col: str) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_TAG_PATTERN),
            regexp_extract(tag, _CANONICAL_TARGET_PATTERN, 1),
        )
        raw_target = canonical.when(
            tag.rlike(_REFRESH_TAG_PATTERN),
            regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    return array_compact(
        transform(regexp_extract_all(html_col, lit(_TAG_PATTERN), 1), extract_target)
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small list of ``(action, host, path)`` tuples."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.sql("SELECT 1").select(
        inline(entries.cast("array<struct<action:string,host:string,path:string>>"))
    )


class _RuleIndex:
    """Rules indexed by host. Matching uses one join per distinct rule host depth (number of domain labels)."""

    def __init__(self, rules: DataFrame, max_broadcast_bytes: int) -> None:
        host = _lower_ascii("host")
        path = coalesce("path", lit(""))
        rule_text = concat(host, path)
        # Field order sets precedence: longest rule, then allow over block, then lexicographically greatest.
        entry = struct(
            length(rule_text).alias("length"),
            (col("action") == ALLOW).alias("allows"),
            rule_text.alias("rule"),
            path.alias("prefix"),
        )
        valid_df = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        estimated_bytes, self._depths = valid_df.agg(
            F.sum(3 * octet_length(rule_text) + _RULE_OVERHEAD_BYTES),
            collect_set(size(split("host", r"\."))),
        ).first()
        self._is_small = (estimated_bytes or 0) <= max_broadcast_bytes
        self._by_host = valid_df.groupBy(host.alias("domain")).agg(
            collect_set(entry).alias("entries")
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the best-matching ``rule`` and its ``allows`` flag per ``host`` and ``path``; null if none matches."""
        input_cols = df.columns
        best_match = lit(None).cast(
            self._by_host.schema["entries"].dataType.elementType
        )
        df = df.withColumn("best", best_match)
        for depth in sorted(self._depths):
            df = df.withColumn("domain", substring_index("host", ".", -depth))
            if self._is_small:
                df = df.join(broadcast(self._by_host), "domain", "left")
            else:
                df = SaltedGroups(
                    materialize(df, "domains"), ["domain"], input_cols
                ).look_up(self._by_host)
            matching_rules = F.filter(
                "entries", lambda entry: col("path").startswith(entry["prefix"])
            )
            df = df.select(
                *input_cols, greatest("best", array_max(matching_rules)).alias("best")
            )
        return df.select(*input_cols, "best.rule", "best.allows")


def _find_blocked_aliases(edges_df: DataFrame, rule_index: _RuleIndex) -> DataFrame:
    """Return each ``address`` in a blocked component, with its smallest blocked address as ``blocked_alias``."""
    components_df = connected_components(edges_df).withColumnRenamed("node", "address")
    evaluated_df = rule_index.apply(
        components_df.select(
            "*", *_extract_host_and_path(concat(lit("://"), "address"))
        )
    )
    blocked_df = (
        evaluated_df.filter(~col("allows"))
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return (
        SaltedGroups(components_df, ["component"], ["address"])
        .look_up(blocked_df, "inner")
        .drop("component")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``action``, ``host`` and ``path``. A rule matches
    its host and all subdomains by path prefix. The longest matching rule takes precedence, and allow wins ties.

    Aliases come from canonical links and meta refresh redirects in the HTML, and from the ``url`` and ``target``
    pairs in ``redirects`` (for example, a crawler log). A matching rule determines a page's verdict regardless of its
    aliases. Other pages are allowed unless they are transitively linked to a blocked address, crawled or not.

    A URL that is null or lacks ``://`` has an empty host and path, has no rule or links, and is allowed. Null or
    empty HTML has no links, and long HTML is not truncated. Duplicate rows and rows with null IDs are all evaluated
    and returned. Rules with no host or an unknown action are ignored, and a null rule path matches all paths. Other
    columns are ignored, and any input may be empty.
    """
    with scratch_scope() as materialize_output:
        rule_index = _RuleIndex(rules, max_broadcast_bytes)
        parsed_df = pages.select(
            "page_id",
            *_extract_host_and_path("url"),
            _normalize_url("url").alias("address"),
            _extract_alias_targets("html").alias("targets"),
        )
        parsed_df = materialize(parsed_df, "pages")
        targets_df = parsed_df.withColumn("target", explode("targets")).withColumn(
            "target", _resolve_url(col("target"))
        )
        edges_df = targets_df.select("address", _normalize_url("target"))
        if redirects is not None:
            edges_df = edges_df.union(
                redirects.select(_normalize_url("url"), _normalize_url("target"))
            )
        salted_pages = SaltedGroups(parsed_df.drop("targets"), ["address"], ["page_id"])
        evaluated_df = rule_index.apply(
            salted_pages.look_up(
                _find_blocked_aliases(edges_df.toDF("one", "other"), rule_index)
            )
        )
        verdict = (
            when(coalesce("allows", isnull("blocked_alias")), ALLOW)
            .otherwise(BLOCK)
            .alias("verdict")
        )
        return materialize_output(
            evaluated_df.select(
                "page_id", "host", "path", "rule", verdict, "blocked_alias"
            ),
            "verdicts",
        )
