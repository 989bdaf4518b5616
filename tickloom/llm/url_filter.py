"""URL allowlist and blocklist filtering using short hash prefixes.

Each URL is expanded into its host-suffix and path-prefix expressions, so matching is an equi-join
regardless of the number of rules. The join key is the first four bytes of an expression's SHA-256
digest, and candidate matches are verified against the full digest. Everything runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tickloom.operators.skew import lookup_join

# Bounds the number of distinct host depths and path lengths collected to the driver.
MAX_RULE_LENGTH = 4096
_VALID_VERDICTS = ("allow", "block")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each page.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule matches its host
    and all subdomains when its path is a prefix of the URL's. The longest rule takes precedence,
    then the longer host, then block. If none matches, `rule` is null and `verdict` is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to `?` or `#`. Both are empty for a null URL or one without `://`. Rows are deduplicated
    by id, host and path, other columns are ignored, and either input may be empty. Rules without
    a host or a valid verdict are ignored, and a null rule path matches every path.
    """
    if default not in _VALID_VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isin(*_VALID_VERDICTS))

    url = coalesce(col(url_col).cast("string"), lit(""))
    parsed = pages.select(
        col(id_col).alias("page_id"),
        _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    hash_prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    expressions = parsed.withColumn("digest", explode_outer(_expression_digests(rules)))

    rule = concat("host", "path")
    precedence = struct(length(rule), length("host"), "verdict", rule.alias("rule"))
    rule_lookup = rules.withColumn(
        "digest", _hash_host_path(col("host"), col("path"))
    ).select(
        hash_prefix.alias("prefix"),
        col("digest").alias("rule_digest"),
        precedence.alias("listing"),
    )
    verified_match = when(col("digest") == col("rule_digest"), col("listing"))
    return (
        lookup_join(
            expressions.withColumn("prefix", hash_prefix),
            rule_lookup.distinct(),
            ["prefix"],
        )
        .groupBy(*parsed.columns)
        .agg(F.max(verified_match).alias("winner"))
        .select(
            *parsed.columns,
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def _expression_digests(rules: DataFrame) -> Column:
    """Hash a URL's expressions at the host depths and path lengths that occur in `rules`."""
    too_long = length(concat("host", "path")) > MAX_RULE_LENGTH
    n_too_long, host_depths, path_lengths = rules.agg(
        count_if(too_long),
        collect_set(when(~too_long, _depth("host"))),
        collect_set(when(~too_long, length("path"))),
    ).first()
    if n_too_long:
        raise ValueError(
            f"{n_too_long} rules are longer than {MAX_RULE_LENGTH} characters"
        )

    def filter_at_most(values: list[int], upper_bound: Column) -> Column:
        return F.filter(
            lit(sorted(values)).cast("array<int>"), lambda value: value <= upper_bound
        )

    host_suffixes = transform(
        filter_at_most(host_depths, _depth("host")),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    path_prefixes = transform(
        filter_at_most(path_lengths, length("path")), lambda n: left("path", n)
    )
    return flatten(
        transform(
            host_suffixes,
            lambda host: transform(
                path_prefixes, lambda path: _hash_host_path(host, path)
            ),
        )
    )


def _depth(host_col: str) -> Column:
    return length(host_col) - length(replace(host_col, lit("."))) + 1


def _hash_host_path(host: Column, path: Column) -> Column:
    # "?" cannot appear in a URL's host or path, so it is an unambiguous separator.
    return sha2(concat(host, lit("?"), path), 256)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
