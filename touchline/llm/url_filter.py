"""URL allow/block filtering with indexed pattern rules, using only DataFrame functions.

A rule has the form ``host/path``. It matches that host and its subdomains when the URL path starts
with the rule's path. A rule without a slash matches every path. ``*`` matches any characters within
the host or path.

An inverted index keys each rule by its literal token that occurs in the fewest URLs. URLs are
joined to the index on their tokens, so regular expressions run only for candidate rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    translate,
    when,
)

from touchline.functions.columns import total
from touchline.llm.skew import skew_aware_join
from touchline.operators.joins import broadcast_if_small
from touchline.workspace import materialize

RULES = "rule string, verdict string"

# Indexes up to this size are broadcast. Larger ones use a salted shuffle join that spreads each
# token's URLs over SALTS salt values.
MAX_BROADCAST_BYTES = 64 << 20
SALTS = 32

_ENTRY_BYTES = 100
_TOKEN = "[A-Za-z0-9]+"
# A rule token is only guaranteed to be a token of a matching URL if literal separators delimit it.
_CLOSED_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"
# Catch-all token added to every URL, used as the index key for rules with no delimited token.
_ANY_URL = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest matching rule takes precedence.
    Ties go to ``block``, then to the first rule in code point order. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated. Rules
    with a null field are ignored. There is one output row per input row, including null ids and
    duplicates, so empty input gives empty output. Columns other than ``page_id`` and ``url`` are
    ignored.
    """
    urls_df = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    address = concat("host", "path")
    index_df = index_rules(rules, urls_df.select(address.alias("address")))

    # Append a null token that never joins, so counting it recovers each page's input row count.
    tokens = array_append(_tokens(address, _TOKEN), lit(None).cast("string"))
    url_tokens_df = urls_df.withColumn("asked", explode(tokens))
    join_condition = (col("asked") == col("token")) & regexp_like(address, col("regex"))
    entry_bytes = (
        octet_length(concat("token", "rule", "verdict", "regex")) + _ENTRY_BYTES
    )
    if index_df.agg(total(entry_bytes)).first()[0] <= MAX_BROADCAST_BYTES:
        index_df = broadcast(index_df)
    else:
        index_df = index_df.withColumn(
            "salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        join_condition &= pmod(F.hash("page_id", address), SALTS) == col("salt")

    precedence = struct(-length("rule"), col("verdict") != "block", "rule", "verdict")
    best_match_df = (
        url_tokens_df.join(index_df, join_condition, "left")
        .groupBy(*urls_df.columns)
        .agg(
            F.min(when(isnotnull("rule"), precedence)).alias("best"),
            count_if(isnull("asked")).alias("rows"),
        )
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    result_df = best_match_df.withColumn("rows", explode(sequence(lit(1), "rows")))
    return result_df.select(*urls_df.columns, "best.rule", verdict)


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each ``rule`` and ``verdict`` with its ``regex`` and index key ``token``.

    The key is the rule's least frequent token across all ``addresses``, with ties broken by
    frequency among the rules.
    """
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    delimited_tokens = _tokens(concat(host, lit(" "), path), _CLOSED_TOKEN)
    rule_tokens_df = materialize(
        rules.select("rule", "verdict")
        .dropna()
        .withColumn("token", explode(delimited_tokens))
    )
    rule_counts = materialize(
        rule_tokens_df.groupBy("token").agg(count("*").alias("uses"))
    )
    url_counts = (
        addresses.select(explode(_tokens(col("address"), _TOKEN)).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("urls"))
        .join(broadcast_if_small(rule_counts, rule_counts.count()), "token", "semi")
    )
    token_counts = materialize(
        rule_counts.join(url_counts, "token", "left").fillna({"urls": 0})
    )

    sort_key = struct(col("token") == _ANY_URL, "urls", "uses", "token")
    subdomains = lit(r"(?s)\A(?:[^/]*\.)?")
    host_end = lit(r"(?=/|\z)")
    regex = concat(
        subdomains,
        _wildcard_to_regex(host, "[^/]*"),
        host_end,
        _wildcard_to_regex(path, ".*"),
    )
    return materialize(
        skew_aware_join(rule_tokens_df, token_counts, "token")
        .groupBy("rule", "verdict")
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("regex", regex)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column, pattern: str) -> Column:
    return array_union(regexp_extract_all(text, lit(pattern), 0), lit([_ANY_URL]))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
