"""URL filtering with allow and block rules on hosts and paths, for rule lists of any size.

Each URL is expanded into candidate expressions that a rule could match: a host suffix followed by
a path prefix. These are equi-joined to the rules on the first four bytes of their SHA-256 digest,
and each match is confirmed by comparing the full digests.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.corpus import repeated
from aislewise.operators.joins import lookup_join
from aislewise.sources.memory import create_local_df
from aislewise.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    return create_local_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Classify each page's ``url`` against ``rules`` (``verdict``, ``host``, ``path``).

    Returns one row per input row: the id, ``host``, ``path``, the deciding ``rule`` and its
    ``verdict``, or null and ``default`` if no rule matches. The host runs from the first ``://`` to
    ``/``, ``?`` or ``#``, with ASCII letters lower-cased, and the path from there to ``?`` or
    ``#``. Nothing else is normalised. Both are empty for a null URL or one without ``://``.

    A rule matches its host and any subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then a block rule. A null rule
    path matches all paths; rules with no host or an invalid verdict are ignored. Null ids and
    duplicate rows are classified as usual, URLs may have any length, and empty input gives an empty
    result. Other columns are ignored, regardless of their names.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    hashed_rules = staged(_hash_rules(rules))

    def extract_url_part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, group), F.lit(""))

    urls = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    expressions = urls.select(
        "*", F.explode(_url_expressions(hashed_rules)).alias("text")
    )
    probes = _with_digest(expressions, F.col("text"), "digest").drop("text")
    ranked_rules = hashed_rules.select("prefix", "rule_digest", "rank")
    prefix_matches = lookup_join(probes, ranked_rules, ["prefix"], has_copies=True)

    # Input rows are counted separately from confirmed matches, so unmatched URLs are preserved.
    confirmed_matches = prefix_matches.filter(F.col("digest") == F.col("rule_digest"))
    match_ranks = confirmed_matches.select(
        *urls.columns, "rank", F.lit(0).alias("rows")
    )
    best_matches = (
        match_ranks.unionByName(
            urls.withColumn("rows", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*urls.columns)
        .agg(F.max("rank").alias("rank"), F.sum("rows").alias("rows"))
    )
    verdict = F.coalesce("rank.verdict", F.lit(default)).alias("verdict")
    page_id = F.col("id").alias(id_column)
    return repeated(best_matches, "rows").select(
        page_id, "host", "path", "rank.rule", verdict
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule expression, with its digest and precedence ``rank``."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    rank = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    distinct_rules = valid_rules.groupBy("host", "path").agg(F.max(rank).alias("rank"))
    return _with_digest(distinct_rules, rule, "rule_digest")


def _url_expressions(rules: DataFrame) -> Column:
    """Build a URL's candidate expressions, one per applicable rule shape.

    A shape is a host label count and a path length. If all rules of a shape end in a slash, it
    applies only to URLs with a slash at that position. The number of shapes is bounded by the
    maximum rule length, not by the number of rules.
    """
    labels = F.split("host", r"\.")
    path = F.col("path")
    shapes = rules.groupBy(
        F.size(labels).alias("labels"), F.length(path).alias("length")
    ).agg(F.bool_and(path.endswith("/")).alias("slash"))

    def is_applicable(shape: Column) -> Column:
        is_valid_boundary = ~shape["slash"] | (
            F.substring(path, shape["length"], F.lit(1)) == "/"
        )
        return (
            (shape["length"] <= F.length(path))
            & is_valid_boundary
            & (shape["labels"] <= F.size(labels))
        )

    def build_expression(shape: Column) -> Column:
        host_suffix = F.array_join(
            F.slice(labels, -shape["labels"], shape["labels"]), "."
        )
        return F.concat(host_suffix, F.left(path, shape["length"]))

    shapes_json = shapes.agg(F.to_json(F.collect_list(F.struct("*")))).first()[0]
    shapes_array = F.from_json(
        F.lit(shapes_json), "array<struct<labels: int, length: int, slash: boolean>>"
    )
    return F.transform(F.filter(shapes_array, is_applicable), build_expression)


def _with_digest(df: DataFrame, text: Column, digest_column: str) -> DataFrame:
    hashed = df.withColumn(digest_column, F.unhex(F.sha2(text, 256)))
    return hashed.withColumn("prefix", F.substring(digest_column, 1, 4))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
