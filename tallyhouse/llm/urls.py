"""Allow or block URLs using a table of host and path rules, with built-in Spark functions only.

Each URL is expanded into candidate lookup keys: combinations of its host suffixes and path prefixes.
These are joined to the rules on the first four bytes of their SHA-256 digests, and matches are verified on the full
digest. This is an equi-join, so it scales to as many rules as pages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import quoted_col
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 2_048

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` (its host and path) and ``verdict`` for every row.

    A rule ``(verdict, host, path)`` matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence; ties go to the longer host, then to a block. A null path is treated as empty and
    matches every path, and rules without a host or verdict are ignored. If no rule matches, the verdict is ``default``.

    The host is the text between ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased; the path extends to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Null ids and duplicate rows are preserved,
    other columns are ignored, and an empty table gives an empty result.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(quoted_col(url_column), F.lit("")), _HOST_AND_PATH, group
        )
        for group in (1, 2)
    )
    parsed = pages.select(
        quoted_col(id_column).alias("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    rules = materialize(_prepare_rules(rules))

    def digest_prefix(digest_column: str) -> Column:
        return F.substring(digest_column, 1, prefix_bytes).alias("prefix")

    # Hashing keeps these lists small: they average about one rule each until there are billions of rules.
    buckets = rules.groupBy(digest_prefix("digest")).agg(
        F.collect_list(F.struct("digest", "ranked")).alias("rules")
    )
    lookup_keys = _expand_lookup_keys(
        materialize(parsed.select("host", "path").distinct()), rules
    )
    candidates = skew_aware_join(
        lookup_keys.select("*", digest_prefix("digest")), materialize(buckets), "prefix"
    )
    matches = candidates.withColumn("hit", F.explode("rules")).where(
        "hit.digest = digest"
    )
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max("hit.ranked").alias("winner"))
    )
    return skew_aware_join(parsed, best_matches, "host", "path", how="left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path, adding a digest and a struct that sorts by precedence."""
    host, path = F.col("host"), F.col("path")
    normalized = rules.select(
        "verdict",
        _ascii_lower(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    precedence = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    valid_rules = normalized.where("verdict is not null and host != ''")
    return (
        valid_rules.groupBy(host, path)
        .agg(F.max(precedence).alias("ranked"))
        .withColumn("digest", _digest(host, path))
    )


def _expand_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into digests of the host suffix and path prefix combinations that could match a rule.

    Only host label counts and path lengths that occur in the rules are generated, and a prefix must end
    in a slash if all rules of its length do. This keeps the number of keys small even for a very long URL.
    """
    path_length = F.length("path")
    if not rules.where(F.col("ranked.length") > MAX_RULE_LENGTH).isEmpty():
        raise ValueError(f"A rule has more than {MAX_RULE_LENGTH} characters")
    size_exprs = (
        F.size(F.split("host", r"\.")),
        path_length,
        F.when(~F.col("path").endswith("/"), path_length),
    )
    label_counts, prefix_lengths, non_slash_lengths = rules.agg(
        *map(F.collect_set, size_exprs)
    ).first()

    def sorted_int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def is_candidate_prefix(size: Column) -> Column:
        has_valid_ending = F.array_contains(
            sorted_int_array(non_slash_lengths), size
        ) | F.left("path", size).endswith("/")
        return (size <= path_length) & has_valid_ending

    truncated_hosts = F.array(
        *(F.substring_index("host", ".", -n_labels) for n_labels in label_counts)
    )
    suffixes = F.array_distinct(truncated_hosts.cast("array<string>"))
    prefixes = F.transform(
        F.filter(sorted_int_array(prefix_lengths), is_candidate_prefix),
        lambda size: F.left("path", size),
    )
    expanded = urls.withColumn("path_prefix", F.explode(prefixes)).withColumn(
        "host_suffix", F.explode(suffixes)
    )
    return expanded.select(
        "host",
        "path",
        _digest(F.col("host_suffix"), F.col("path_prefix")).alias("digest"),
    )


def _digest(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. ``#`` is a safe separator because neither URL component can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
