"""Allow or block URLs using an arbitrarily large table of host and path rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
equi-joined to the rules on a SHA-256 prefix, and each match is verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, record
from tallymill.llm.corpus import null_to_empty
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each `page_id` and `url` row.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if the
    URL's path starts with the rule's. The longest match wins, with ties broken by longer host,
    then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    A null or unparseable URL has an empty host and path, and matches no rule. Rows with null or
    duplicate ids are evaluated like any other. A rule with a null path covers its whole host; one
    without a host or with an unknown verdict is ignored, as are other columns. Either table may
    be empty. `prefix_bytes`, from 1 to 7, only affects how many prefix matches need verifying.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    valid_rules_df = _prepare_rules(rules)
    # A prefix has one entry per distinct rule that hashes to it; collisions are rare.
    lookup_df = valid_rules_df.groupBy(
        _hash_prefix("digest", prefix_bytes).alias("prefix")
    ).agg(F.collect_list(F.struct("digest", "claim")).alias("entries"))
    urls_df = pages.select(
        F.monotonically_increasing_id().alias("row_no"),
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    digest = _digest(F.col("expression.host"), F.col("expression.path"))
    exploded_df = (
        materialize(urls_df, "urls")
        .withColumn("expression", F.explode_outer(_lookup_expressions(valid_rules_df)))
        .withColumn("prefix", _hash_prefix(digest, prefix_bytes))
    )
    exact_match = F.get(F.filter("entries", lambda entry: entry["digest"] == digest), 0)
    return (
        skew_join(exploded_df, materialize(lookup_df, "url-rules"), ["prefix"])
        .groupBy(*urls_df.columns)
        .agg(F.max(exact_match["claim"]).alias("winner"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("winner.rule").alias("rule"),
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules and add a `digest` and a precedence sort key, `claim`."""
    host, path = F.col("host"), F.col("path")
    rule = F.concat(host, path)
    precedence = record(
        length=F.length(rule), host_length=F.length(host), rule=rule, verdict="verdict"
    )
    return (
        rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(_ascii_lower(host).alias("host"), null_to_empty(path).alias("path"))
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .select(
            "host",
            "path",
            _digest(host, path).alias("digest"),
            precedence.alias("claim"),
        )
    )


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build a row's (host suffix, path prefix) pairs, limited to the sizes that occur in rules.

    Only the distinct sizes are collected, and their count is bounded by the longest rule's length.
    """
    host, path = F.col("host"), F.col("path")
    num_labels = F.size(F.split(host, r"\."))
    rule_sizes = rules.agg(
        F.collect_set(num_labels), F.collect_set(F.length(path))
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    label_counts = F.filter(label_counts, lambda count: count <= num_labels)
    path_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))

    def build_host_path_pairs(count: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -count)
        return F.transform(
            path_lengths, lambda n: record(host=suffix, path=F.left(path, n))
        )

    return F.flatten(F.transform(label_counts, build_host_path_pairs))


def _digest(host: Column, path: Column) -> Column:
    # `#` is a safe delimiter because it cannot appear in a URL's host or path.
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _hash_prefix(digest: ColumnOrName, num_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * num_bytes), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
