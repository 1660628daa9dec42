"""URL allowlisting and blocklisting by host and path prefix, using only DataFrame functions.

Each URL is expanded into *expressions*: every combination of host suffix and path prefix that could
match a rule. Expressions are equi-joined to the rules on a short prefix of their SHA-256 digests.
The few candidate matches are verified against the full digest, and the longest rule wins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.names import get_unique_column_name
from shelfline.llm.batches import sanitize_text
from shelfline.operators.joins import join_lookups
from shelfline.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_digits: int = 8,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be any size. A rule matches its
    host and all subdomains when its path is a prefix of the URL's. A null path matches every path,
    and rules without a host or verdict are ignored. Ties in rule length go to the longer host, then
    to ``block``. ``prefix_digits`` is the number of hex digits of the digest used as the join key;
    it does not affect the result.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path and the ``default`` verdict. Long and duplicate URLs are
    classified like any other, and empty input gives empty output. Existing columns with the same
    names are overwritten.
    """
    if not 1 <= prefix_digits <= 15:
        raise ValueError(f"a hash prefix has 1 to 15 hex digits, not {prefix_digits}")
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    site_col, match_col = (
        get_unique_column_name(name, pages) for name in ("_site", "_winner")
    )

    with Scratch(pages.sparkSession) as scratch:
        hashed_rules = scratch.keep(_hash_rules(rules, prefix_digits))
        max_host_labels, path_lengths = hashed_rules.selectExpr(
            "coalesce(max(size(split(host, '[.]'))), 1)", "collect_set(length(path))"
        ).first()
        # URLs that share this host suffix and path prefix match the same rules, so classify them once.
        site_key = F.struct(
            F.substring_index("host", ".", -max_host_labels).alias("host"),
            F.left("path", F.lit(max(path_lengths, default=0))).alias("path"),
        )
        parsed = pages.withColumns(
            {"host": _ascii_lower(host), "path": path}
        ).withColumn(site_col, site_key)
        sites = parsed.select(F.col(site_col).alias("site")).distinct()
        best_rules = _select_best_rules(
            _expand_url_expressions(sites, path_lengths, prefix_digits),
            hashed_rules,
            scratch,
        )
        best_rules = Scratch(pages.sparkSession).keep(
            best_rules.toDF(site_col, match_col)
        )

    result_columns = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return (
        join_lookups(parsed, best_rules, how="left")
        .withColumns(result_columns)
        .drop(site_col, match_col)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _with_digest(expressions: DataFrame, prefix_digits: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of the host and path, and its numeric ``prefix``.

    Hosts never contain the ``#`` separator, so distinct pairs always give distinct hash inputs.
    """
    hashed = expressions.withColumn(
        "digest", F.sha2(F.concat_ws("#", "host", "path"), 256)
    )
    prefix = F.conv(F.left("digest", F.lit(prefix_digits)), 16, 10).cast("bigint")
    return hashed.withColumns({"prefix": prefix, "digest": F.unhex("digest")})


def _hash_rules(rules: DataFrame, prefix_digits: int) -> DataFrame:
    host = _ascii_lower(sanitize_text("host")).alias("host")
    path = sanitize_text("path").alias("path")
    valid_rules = rules.select(host, path, "verdict").filter(
        "host != '' AND verdict IS NOT NULL"
    )
    return _with_digest(valid_rules, prefix_digits)


def _expand_url_expressions(
    sites: DataFrame, path_lengths: list[int], prefix_digits: int
) -> DataFrame:
    host_suffixes = """transform(sequence(1, size(split(site.host, '[.]'))),
                         labels -> substring_index(site.host, '.', -labels))"""
    valid_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("site.path")
    )
    path_prefixes = F.transform(valid_lengths, lambda n: F.left("site.path", n))
    expressions = sites.withColumn("host", F.explode(F.expr(host_suffixes)))
    return _with_digest(
        expressions.withColumn("path", F.explode(path_prefixes)), prefix_digits
    )


def _select_best_rules(
    expressions: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
    )
    deduplicated_rules = rules.groupBy("prefix", "digest").agg(
        F.max(precedence).alias("claim")
    )
    entries = F.collect_list(F.struct("digest", "claim")).alias("rules")
    buckets = deduplicated_rules.groupBy("prefix").agg(entries)
    candidates = join_lookups(
        expressions.select("site", "prefix", "digest"), scratch.keep(buckets)
    )
    matches = candidates.withColumn("listed", F.explode("rules")).filter(
        "listed.digest = digest"
    )
    return matches.groupBy("site").agg(F.max("listed.claim"))
