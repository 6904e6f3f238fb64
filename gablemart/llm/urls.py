"""Apply URL allow and block rules using only built-in Spark functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These
are prefiltered on the first four bytes of the rules' SHA-256 digests, which fit in memory for much
larger rule sets than the full rules do. The remaining candidates are joined on the full digest.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gablemart.llm.columns import (
    attach_by_key,
    lower_ascii,
    row_key,
    sanitize_text,
    unique_column_name,
)
from gablemart.operators.skew import SALT_COLUMN, salt_hot_keys
from gablemart.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Rule sets above these limits use a shuffle join with salted hot keys.
MAX_BROADCAST_PREFIXES = 4_000_000
MAX_BROADCAST_RULE_BYTES = 32 * 2**20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path (without query) following the first ``://``."""
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return lower_ascii(host), path


def _with_digest(df: DataFrame, expression: Column) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed.withColumn(
        "prefix", F.expr("bigint(conv(hex(substr(digest, 1, 4)), 16, 10))")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add a digest and a ``ruling`` struct that sorts by precedence."""
    normalized = rules.select(
        lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter("host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        F.raise_error(F.concat(F.lit("a rule must allow or block, not "), "verdict"))
    )
    deduplicated = (
        normalized.dropna().groupBy("host", "path").agg(F.max(verdict).alias("verdict"))
    )
    rule = F.concat("host", "path")
    ranked_verdict = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return materialize(
        _with_digest(deduplicated.withColumn("ruling", ranked_verdict), rule)
    )


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rule count, estimated size, and distinct host label counts and path lengths.

    The collected sets stay small because their size is bounded by the maximum rule length.
    """
    return rules.selectExpr(
        "count(*) AS rules",
        "coalesce(sum(octet_length(ruling.rule) + 128), 0) AS bytes",
        "collect_set(size(split(host, '[.]'))) AS label_counts",
        "collect_set(length(path)) FILTER (WHERE endswith(path, '/')) AS folder_lengths",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/')) AS other_lengths",
    ).first()


def _expand_url_expressions(urls: DataFrame, rule_stats: Row) -> DataFrame:
    """Expand URLs into expression digests, only for label counts and path lengths used by rules."""
    host, path = F.col("host"), F.col("path")

    def get_stat_array(name: str) -> Column:
        return F.lit(sorted(rule_stats[name])).cast("array<int>")

    labels = F.split(host, "[.]")
    suffixes = F.transform(
        F.filter(get_stat_array("label_counts"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    lengths = F.array_union(
        F.filter(
            get_stat_array("folder_lengths"), lambda n: F.substring(path, n, 1) == "/"
        ),
        F.filter(get_stat_array("other_lengths"), lambda n: n <= F.length(path)),
    )
    prefixes = F.transform(lengths, lambda n: F.left(path, n))
    expressions = urls.select(
        "key", prefixes.alias("paths"), F.explode(suffixes).alias("host")
    )
    expressions = expressions.select("key", "host", F.explode("paths").alias("path"))
    return _with_digest(expressions, F.concat(host, path)).select(
        "key", "prefix", "digest"
    )


def _join_rules(
    expressions: DataFrame, rules: DataFrame, on: str, how: str, small: bool
) -> DataFrame:
    if small:
        return expressions.join(F.broadcast(rules), on, how)
    expressions, rules = salt_hot_keys(expressions, rules, [on], "key")
    return expressions.join(rules, [on, SALT_COLUMN], how).drop(SALT_COLUMN)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null path matches any path. The longest
    rule takes precedence, then the longer host, then block over allow. Rules without a host or
    verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null and
    empty URLs and those without ``://``, whose host and path are empty. Rows with null or duplicate
    ids are each evaluated on their own URL, with no length limit. Existing columns with the output
    names are replaced and all other columns are preserved. Either input may be empty.
    """
    compiled = _compile_rules(rules)
    stats = _collect_rule_stats(compiled)
    key = row_key(id_column, url_column)
    host, path = parse_host_and_path(sanitize_text(url_column))
    urls = pages.select(key.alias("key"), host.alias("host"), path.alias("path"))
    broadcast_prefixes = stats.rules <= MAX_BROADCAST_PREFIXES
    broadcast_rules = stats.bytes <= MAX_BROADCAST_RULE_BYTES
    candidates = _join_rules(
        _expand_url_expressions(urls, stats),
        compiled.select("prefix"),
        "prefix",
        "semi",
        broadcast_prefixes,
    )
    matches = _join_rules(
        candidates,
        compiled.select("digest", "ruling"),
        "digest",
        "inner",
        broadcast_rules,
    )
    best_matches = matches.groupBy("key").agg(F.max("ruling").alias("value"))
    match_column = unique_column_name(pages)
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.col(match_column)["rule"],
        "verdict": F.coalesce(F.col(match_column)["verdict"], F.lit(default)),
    }
    return (
        attach_by_key(pages, key, best_matches, match_column)
        .withColumns(output_columns)
        .drop(match_column)
    )
