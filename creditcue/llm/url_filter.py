"""Allow or block URLs by pattern rules, using only DataFrame functions.

Each rule is indexed by its literal token that is least frequent among the URLs. URLs are joined to
this inverted index on their own tokens, and only the candidate rules are evaluated as regular
expressions, so the cost per URL is nearly independent of the number of rules.

A pattern is matched against the URL without its scheme, with A-Z of the host in lower case:

=========  ==========================================================
``||``     at the start: the host or any of its subdomains
``|``      at the start or the end: the start or the end of the URL
``*``      any text
``^``      the end, or a character other than A-Z, a-z, 0-9, ``_.%-``
=========  ==========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.sources.scratch import materialize, materialize_stage

RULE_SCHEMA = "pattern string, verdict string, priority int"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# A pattern token must be delimited on both sides, or it could be part of a longer URL token.
_CLOSED_TOKEN = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules without a delimited token are indexed under it.
_CATCH_ALL_TOKEN = ""


def site_pattern(host: str, path: str) -> str:
    """Build a pattern matching a host and its subdomains, with ``path`` as the path prefix."""
    return f"||{host}{path or '^'}"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each row's id, ``url``, ``host``, ``path``, matched ``pattern`` and ``verdict``.

    ``rules_df`` follows ``RULE_SCHEMA``. Among matching rules, the highest priority wins, then the
    longest pattern, then ``block`` over ``allow``. If no rule matches, the pattern is null and the
    verdict is ``default``. Rules missing a pattern or verdict are ignored, and a null priority is
    treated as 0.

    A URL that is null or has no ``://`` gets an empty host and path, and matches no rule. URLs are
    never truncated. Null ids and duplicate rows are preserved, other columns are not read, and
    empty input produces empty output.
    """
    urls_df = pages_df.select(id_column, col(url_column).cast("string")).toDF(
        "id", "url"
    )
    index_df = materialize_stage(
        pages_df.sparkSession, lambda: index_rules(rules_df, urls_df)
    )

    deduplicated_df = urls_df.groupBy("id", "url").agg(count("*").alias("copies"))
    tokens_df = deduplicated_df.withColumn("subject", _normalised_url()).withColumn(
        "token", _explode_tokens(col("subject"))
    )
    candidates_df = join_lookup(
        tokens_df,
        index_df,
        ["token"],
        spread_by=["id", "url"],
        broadcast=fits_broadcast(index_df),
    )
    is_match = col("url").contains("://") & regexp_like("subject", col("regex"))
    rule = struct("priority", length("pattern"), "verdict", "pattern")
    best_rule_df = (
        candidates_df.withColumn("rule", when(is_match, rule))
        .where(col("regex").isNotNull() | (col("token") == _CATCH_ALL_TOKEN))
        .groupBy("id", "url", "copies")
        .agg(F.max("rule").alias("rule"))
    )
    return best_rule_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(id_column),
        "url",
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
        col("rule.pattern").alias("pattern"),
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules_df: DataFrame, urls_df: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its ``token`` found in the fewest URLs."""
    valid_rules_df = rules_df.where(
        (col("pattern") != "") & col("verdict").isNotNull()
    ).select("pattern", "verdict", zeroifnull("priority").alias("priority"))
    delimited_tokens = regexp_extract_all("pattern", lit(_CLOSED_TOKEN), 0)
    rule_tokens_df = valid_rules_df.withColumn(
        "token", explode(array_append(delimited_tokens, _CATCH_ALL_TOKEN))
    )
    distinct_tokens_df = materialize(rule_tokens_df.select("token").distinct())
    url_tokens_df = urls_df.select(_explode_tokens(_normalised_url()).alias("token"))
    if fits_broadcast(distinct_tokens_df):
        url_tokens_df = url_tokens_df.join(
            broadcast(distinct_tokens_df), "token", "left_semi"
        )
    token_rank = struct(zeroifnull("count"), -length("token"), "token")
    return (
        rule_tokens_df.join(url_tokens_df.groupBy("token").count(), "token", "left")
        .groupBy(valid_rules_df.columns)
        .agg(F.min(token_rank)["token"].alias("token"))
        .withColumn("regex", _to_regex(col("pattern")))
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PARTS, group), lit(""))


def _extract_host() -> Column:
    return translate(_extract_url_part(1), _UPPER, _UPPER.lower())


def _normalised_url() -> Column:
    return concat(_extract_host(), _extract_url_part(2), _extract_url_part(3))


def _explode_tokens(url: Column) -> Column:
    return explode(
        array_union(split(url, "[^A-Za-z0-9]+"), array(lit(_CATCH_ALL_TOKEN)))
    )


def _to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"^\|{1,2}|\|\z", "")
    body = regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    body = regexp_replace(body, r"\*+", ".*")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9_.%-]|\z)"))
    start_anchor = when(pattern.startswith("||"), r"^(?:[^/?#]*\.)?").when(
        pattern.startswith("|"), "^"
    )
    return concat_ws(
        "", lit("(?s)"), start_anchor, body, when(pattern.endswith("|"), r"\z")
    )
