"""Filter URLs against allow/block rule tables of any size, using only built-in functions.

Each URL is expanded into lookup expressions: its host suffixes concatenated with its path prefixes.
These are equi-joined to the rules on a SHA-256 hash prefix. Each match is then verified against the
full digest, and the longest matching rule determines the verdict.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    right,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from riskloom.llm.frames import join_lookup

VERDICTS = ("allow", "block")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class _RuleShapes(NamedTuple):
    """Distinct host label counts, path lengths and final path characters across the rules.

    The list sizes are bounded by the length of the longest rule and by the character set.
    """

    label_counts: list[int]
    path_lengths: list[int]
    last_characters: list[str]


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (`verdict`, `host`, `path`) rules. Read long lists from storage."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rules_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` and `verdict` columns based on each row's `url`.

    The host runs from the first '://' to '/', '?', '#' or the end, with A-Z lower-cased, and the
    path from there to '?', '#' or the end. Both are empty for a null URL or one without '://'.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest `rule` (host plus path) takes precedence, with ties broken by the
    longer host and then by 'block'. If no rule matches, `rule` is null and the verdict is `default`.
    A null rule path is treated as empty. Rules with no host, an unknown verdict, or a non-empty
    path without a leading '/' are ignored.

    All input rows and columns are returned, so select only the columns you need. URLs are truncated
    to the part that a rule could match and deduplicated, so each distinct value is evaluated once.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be 'allow' or 'block', and prefix_bytes from 1 to 7"
        )
    rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        F.expr("ifnull(path, '') AS path"),
    ).filter(
        f"verdict IN {VERDICTS} AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    shape_cols = size(split("host", r"\.")), F.length("path"), F.expr("right(path, 1)")
    shapes = _RuleShapes(*map(sorted, rules.agg(*map(collect_set, shape_cols)).first()))

    url = coalesce("url", lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    join_keys = {
        "host_end": substring_index("host", ".", -max(shapes.label_counts, default=0)),
        "path_start": left("path", lit(max(shapes.path_lengths, default=0))),
    }
    url_keys_df = parsed_df.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).distinct()
    digests_df = _build_lookup_digests(url_keys_df, shapes)

    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    hashed_rules_df = rules.select(
        sha2(rule, 256).alias("digest"), precedence.alias("precedence")
    )
    candidates_df = hashed_rules_df.groupBy(
        _digest_prefix(prefix_bytes).alias("prefix")
    ).agg(collect_set(struct("digest", "precedence")).alias("candidates"))
    matched_df = join_lookup(
        digests_df, candidates_df, {"prefix": _digest_prefix(prefix_bytes)}, "inner"
    )
    exact_matches = F.expr(
        "filter(candidates, candidate -> candidate.digest = digest).precedence"
    )
    best_match_df = matched_df.groupBy(*join_keys).agg(
        F.max(array_max(exact_matches)).alias("winner")
    )
    result_df = join_lookup(
        parsed_df,
        best_match_df.select(*join_keys, "winner.rule", "winner.verdict"),
        join_keys,
    )
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest_prefix(prefix_bytes: int) -> Column:
    return conv(left("digest", lit(2 * prefix_bytes)), 16, 10).cast("bigint")


def _build_lookup_digests(url_keys_df: DataFrame, shapes: _RuleShapes) -> DataFrame:
    """Compute the `digest` of each host suffix and path prefix pair allowed by the rule `shapes`."""
    suffixes = transform(
        lit(shapes.label_counts).cast("array<int>"),
        lambda count: call_function("substring_index", "host_end", lit("."), -count),
    )
    lengths = lit(shapes.path_lengths).cast("array<int>")
    prefixes = F.filter(
        transform(lengths, lambda length: left("path_start", length)),
        lambda prefix: right(prefix, lit(1)).isin(shapes.last_characters),
    )
    return (
        url_keys_df.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("start", explode(array_distinct(prefixes)))
        .select(
            *url_keys_df.columns, sha2(concat("suffix", "start"), 256).alias("digest")
        )
    )
