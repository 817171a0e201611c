"""Evaluate web captures against the blocklists and allowlists in effect at fetch time.

A list is a history of timestamped entries. Each has a `rule`: a host, which also matches its subdomains, and an
optional path, which also matches its subpaths. Scheme, user, port, query and fragment are ignored. Hosts are
case-insensitive and paths are case-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import (
    Groups,
    skew_aware_join,
    max_before,
    next_row,
    apply_global_scans,
)
from tillsift.llm.rows import join_lookup

# Supported actions in increasing order of precedence, which breaks ties between entries for the same rule and time.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"


def address(url: Column) -> Column:
    """Normalize a URL or rule to its slash-separated host and path segments, or null if it has no host."""
    host = F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )
    path = F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), "/+", "/")
    return F.concat(host, F.rtrim(path, F.lit("/")))


def _host_labels_sql(column: str) -> str:
    return f"split(substring_index({column}, '/', 1), '[.]')"


def _path_segments_sql(column: str) -> str:
    return f"split({column}, '/')"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the [`valid_from`, `valid_to`) block and allow intervals per list and rule; a null end is open-ended.

    `entries` has the columns `list_name`, `rule`, `action`, `effective_at` and `expires_at`. An entry is valid until
    it expires or is superseded by the next one for the same list and rule. Ties are broken by strictest action, then
    latest expiry, so duplicates have no effect. Null is a valid list name. Entries missing a host, a known action or
    an effective time are ignored.
    """
    normalized = entries.select(
        F.col("list_name").cast("string"),
        address(F.col("rule")).alias("rule"),
        F.col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strictness"),
        F.col("expires_at").cast("timestamp_ntz"),
        "action",
    )
    changes = (
        normalized.filter(
            "rule IS NOT NULL AND valid_from IS NOT NULL AND strictness > 0"
        )
        .groupBy("list_name", "rule", "valid_from")
        .agg(
            F.expr(
                "max(struct(strictness, expires_at IS NULL, expires_at, action)) AS entry"
            )
        )
    )
    return (
        Groups.of(checkpoint(changes), "list_name", "rule")
        .with_scans(["valid_from"], successor=next_row("valid_from"))
        .withColumn("valid_to", F.least("entry.expires_at", "successor.valid_from"))
        .select("list_name", "rule", "entry.action", "valid_from", "valid_to")
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def _join_matching_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every rule that matches its `address`, regardless of the rule's validity interval."""
    max_labels, max_segments = intervals.selectExpr(
        f"coalesce(max(size({_host_labels_sql('rule')})), 1)",
        f"coalesce(max(size({_path_segments_sql('rule')})), 1)",
    ).first()
    host_sql = "substring_index(address, '/', 1)"
    rule_sql = f"substring_index({host_sql}, '.', -labels) || substr(substring_index(address, '/', parts), length({host_sql}) + 1)"
    candidates = (
        fetches.withColumn(
            "labels",
            F.expr(
                f"explode(sequence(1, least(size({_host_labels_sql('address')}), {max_labels})))"
            ),
        )
        .withColumn(
            "parts",
            F.expr(
                f"explode(sequence(1, least(size({_path_segments_sql('address')}), {max_segments})))"
            ),
        )
        .withColumn("rule", F.expr(rule_sql))
    )
    return skew_aware_join(
        candidates, intervals.select("rule", "list_name").distinct(), ["rule"]
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the deciding list entry to each capture, based on its `url` and `fetched_at`.

    The entry columns are `list_name`, `rule`, `action`, `valid_from` and `valid_to`, all null if no entry was active.
    Among active entries, the longest host takes precedence, then the longest path, then a block. Captures without a
    timestamp are evaluated against open-ended entries, and those without a host are not blocked. Duplicate rows are
    preserved.

    The as-of join sorts captures and intervals into one timeline per rule and matches each capture to the most
    recently started interval. Timelines are split into evenly sized partitions, so neither a high-traffic host nor a
    long history causes skew.
    """
    join_keys = {
        "address": address(F.col("url")),
        "moment": F.coalesce(
            F.col("fetched_at").cast("timestamp_ntz"), F.expr(_MAX_TIMESTAMP_SQL)
        ),
    }
    intervals = materialize_to_parquet(build_validity_intervals(entries))
    fetches = (
        captures.select(*(key.alias(name) for name, key in join_keys.items()))
        .filter("address IS NOT NULL")
        .distinct()
    )
    interval_starts = intervals.selectExpr(
        "rule",
        "list_name",
        "valid_from AS moment",
        "struct(rule, list_name, valid_from, valid_to, action) AS entry",
    )
    timeline = materialize_to_parquet(
        _join_matching_rules(fetches, intervals).unionByName(
            interval_starts, allowMissingColumns=True
        )
    )
    # Interval starts have a null address, so they sort before captures with the same timestamp.
    decisions = (
        apply_global_scans(
            timeline,
            ["rule", "list_name", "moment", "address"],
            latest=max_before(F.col("entry")),
        )
        .filter(
            "address IS NOT NULL AND latest.rule = rule AND latest.list_name <=> list_name"
        )
        .filter("latest.valid_to IS NULL OR moment < latest.valid_to")
        .groupBy("address", "moment")
        .agg(
            F.expr(
                "max(struct(labels, parts, latest.action = 'block', latest)).latest AS decisive"
            )
        )
        .select("address", "moment", "decisive.*")
    )
    return join_lookup(captures, decisions, "left", **join_keys).withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )
