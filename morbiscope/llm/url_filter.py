"""URL filtering that follows redirects and canonical links, so that aliases cannot bypass a block rule.

An address is a URL without its scheme and fragment. An alias class is a connected component of the undirected graph of
addresses linked by redirects or canonical links. A URL's verdict is, in order of precedence:

1. that of the longest rule matching the URL itself, with ties resolved to allow;
2. allow, if a rule allows any address in its alias class;
3. block, if a rule blocks any address in its alias class;
4. allow.
"""

import html
import string
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns
from morbiscope.llm.components import connected_components
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.workspace import materialize, scratch_folder

VERDICTS = ("allow", "block")
RULE_COLUMNS = ("host", "path", "verdict")
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only so that their contents are skipped.
TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
CANONICAL_TARGET_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
REFRESH_TARGET_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples."""
    schema = pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(RULE_COLUMNS, rule)) for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each row of `pages`, which must have `page_id`, `url` and `html` columns.

    A rule matches its `host` and all subdomains if the URL's path starts with the rule's `path`. Links come from
    canonical and refresh tags anywhere in `html`, and from `url` and `target_url` in `redirects` (e.g. a crawler log).

    Output columns: page_id, host, path, rule (the direct match, or null), verdict, alias_class (the smallest address
    in the class) and alias_rule (set when the verdict is inherited from an alias).

    A URL that is null or lacks "://" has an empty host and path, has no aliases, and is allowed. Null or empty html
    yields no links. Duplicate rows are preserved and other columns are ignored. A rule with a missing host or an
    invalid verdict raises `InputError`; a rule with a null path matches every path.
    """
    require_columns(pages, "pages", ["page_id", "url", "html"])
    require_columns(rules, "rules", RULE_COLUMNS)
    url = F.col("url")
    parsed = materialize(
        pages.select(
            "page_id",
            url,
            _extract_address(url).alias("address"),
            _extract_links().alias("links"),
        )
    )
    with scratch_folder(pages.sparkSession, "aliases") as scratch:
        components = connected_components(
            _build_alias_edges(parsed, redirects), scratch
        )
        aliases = components.selectExpr(
            "stack(2, node, component, component, component) AS (address, alias_class)"
        )
        all_addresses = aliases.union(parsed.select("address", "address"))
        addresses = materialize(
            all_addresses.groupBy("address").agg(
                F.min("alias_class").alias("alias_class")
            ),
            scratch,
        )
        with_rules = materialize(
            addresses.join(_match_longest_rules(addresses, rules), "address", "left"),
            scratch,
        )
        # "allow" sorts before "block", which gives it precedence.
        class_rules = (
            with_rules.dropna(subset="own")
            .groupBy("alias_class")
            .agg(F.min("own").alias("shared"))
        )
        verdicts = materialize(
            join_lookup(
                with_rules, class_rules, "alias_class", "left", spread_by=["address"]
            )
        )
    return join_lookup(parsed, verdicts, "address", spread_by=["page_id"]).select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared.verdict", F.lit("allow")).alias("verdict"),
        "alias_class",
        F.when(F.col("own").isNull(), F.col("shared.rule")).alias("alias_rule"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group_index), F.lit(""))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _lower_ascii(_extract_url_part(url, 1))


def _extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _extract_address(url: Column) -> Column:
    return F.concat(_extract_host(url), _extract_path(url), _extract_url_part(url, 3))


def _extract_request_address(url: Column) -> Column:
    """Return the address as a client would request it, with "/" for an empty path, or null if there is no host."""
    return F.when(
        _extract_host(url) != "",
        F.concat(
            _extract_host(url),
            F.greatest(_extract_path(url), F.lit("/")),
            _extract_url_part(url, 3),
        ),
    )


def _extract_links() -> Column:
    def extract_target(tag: Column) -> Column:
        return F.concat(
            F.regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1),
            F.regexp_extract(tag, REFRESH_TARGET_PATTERN, 1),
        )

    return F.array_distinct(
        F.array_remove(
            F.transform(
                F.regexp_extract_all("html", F.lit(TAG_PATTERN), 1), extract_target
            ),
            "",
        )
    )


def _resolve_link(base: str | None, link: str) -> str | None:
    try:
        return urljoin(
            base or "", html.unescape(link) if "&amp;" in link or "&#" in link else link
        )
    except ValueError:
        return None


def _resolve_links(bases: pa.Array, links: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_link, bases.to_pylist(), links.to_pylist()), pa.string()
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    links = pages.select("url", F.explode("links").alias("link"))
    # Mark the UDF nondeterministic so Spark does not evaluate it again for the downstream filter.
    resolve_udf = F.arrow_udf(_resolve_links, "string").asNondeterministic()
    edges = links.select("url", resolve_udf("url", "link").alias("target_url"))
    if redirects is not None:
        require_columns(redirects, "redirects", edges.columns)
        edges = edges.union(redirects.select(edges.columns))
    source = _extract_request_address(F.col("url"))
    target = _extract_request_address(F.col("target_url"))
    return edges.select(source.alias("source"), target.alias("target")).union(
        pages.select(source, "address")
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules on host suffix and return each matched address with its longest rule's verdict and name as `own`."""
    is_valid = (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    max_labels, n_invalid = rules.select(
        F.max(_label_count("host")), F.count_if(~is_valid.eqNullSafe(True))
    ).first()
    if n_invalid:
        raise InputError(
            f"{n_invalid} rule(s) lack a host or have a verdict other than {' and '.join(VERDICTS)}"
        )
    lookup = rules.select(
        _lower_ascii("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("start"),
        "verdict",
    )

    url = F.concat(F.lit("://"), "address")
    parts = addresses.select(
        "address", _extract_host(url).alias("host"), _extract_path(url).alias("path")
    )
    depths = F.explode(
        F.sequence(F.lit(1), F.least(_label_count("host"), F.lit(max_labels or 1)))
    )
    domains = parts.withColumn("depth", depths).withColumn(
        "domain", F.expr("substring_index(host, '.', -depth)")
    )
    matches = join_lookup(domains, lookup, "domain", spread_by=["address"]).filter(
        F.startswith("path", "start")
    )

    rule_name = F.concat("domain", "start")
    sort_key = F.struct(
        -F.length(rule_name), F.struct("verdict", rule_name.alias("rule")).alias("own")
    )
    return matches.groupBy("address").agg(F.min(sort_key)["own"].alias("own"))


def _label_count(host: str) -> Column:
    return F.size(F.split(host, r"\."))
