"""Allow or block URLs using pattern rules indexed by their rarest literal token.

Testing every rule against every URL does not scale to millions of rules. A rule can only match a
URL that contains all of its literal tokens, so each rule is indexed by the token that is least
frequent among the URLs. Joining on tokens yields candidate rules, and only those run as regexes.

Patterns are matched against host, path and query, using Adblock-style syntax:

- A leading ``||`` matches the host or any of its subdomains; ``|`` anchors the start or the end.
- ``*`` matches any characters; ``^`` matches one non-alphanumeric character, or the start or end.

Only built-in Spark functions are used, and the rules DataFrame can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from tallymart.llm.frames import private_name
from tallymart.operators.joins import filter_by_keys
from tallymart.sources.scratch import staged

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"

# Fallback index key for rules without a literal token. It is added to every URL's tokens.
_MATCH_ALL_TOKEN = ""

# Gambling, pharmacy spam, adult sites and non-content pages.
BLOCKED_PATTERNS = (
    "^casino^",
    "^free-bets^",
    "^cheap-pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "/wp-admin/",
    "/wp-login.php",
    "^add-to-cart=",
)


def _constant_table(
    spark: SparkSession, rows: Sequence[Sequence], *columns: str
) -> DataFrame:
    rows_array = lit([list(row) for row in rows]).cast("array<array<string>>")
    exploded = spark.range(1).select(explode(rows_array).alias("row"))
    return exploded.select(
        *(col("row")[i].alias(name) for i, name in enumerate(columns))
    )


def site_rules(spark: SparkSession, sites: Sequence[tuple[str, str]]) -> DataFrame:
    """Build rules from ``(verdict, "host/path")`` pairs, covering subdomains and subpaths.

    Longer rules have higher priority.
    """
    rules = _constant_table(spark, sites, "verdict", "rule")
    pattern = concat(lit("||"), "rule")
    return rules.withColumns({"pattern": pattern, "priority": length("rule")})


def block_rules(
    spark: SparkSession, patterns: Sequence[str] = BLOCKED_PATTERNS
) -> DataFrame:
    """Build rules that block ``patterns``, with lower priority than any site rule."""
    rows = [("block", pattern, pattern) for pattern in patterns]
    rules = _constant_table(spark, rows, "verdict", "rule", "pattern")
    return rules.withColumn("priority", lit(0))


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"^\|\|?|\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    body = replace(body, lit("*"), lit(".*"))
    start_anchor = when(pattern.startswith("|"), r"\A")
    prefix = when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?").otherwise(start_anchor)
    return concat_ws(
        "", lit("(?s)"), prefix, body, when(pattern.rlike(r"[^|]\|\z"), r"\z")
    )


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def _url_tokens(targets: DataFrame) -> DataFrame:
    tokens = array_append(_tokens(col("target"), "[A-Za-z0-9]+"), _MATCH_ALL_TOKEN)
    return targets.select("target", explode(tokens).alias("token"))


def index_rules(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by its least frequent ``token`` in ``targets``.

    Ties go to the longest token. Text next to a wildcard or an unanchored end is not indexed,
    because it may be part of a longer token in the URL.
    """
    columns = ["rule", "pattern", "verdict", "priority"]
    literals = _tokens(col("pattern"), "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])")
    tokens = (
        rules.select(*columns).dropna().withColumn("token", explode_outer(literals))
    )
    url_counts = _url_tokens(targets).groupBy("token").agg(count("*").alias("urls"))
    tokens = tokens.fillna(_MATCH_ALL_TOKEN, ["token"]).join(
        staged(url_counts), "token", "left"
    )
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    rarest = tokens.groupBy(*columns).agg(F.min(sort_key)["token"].alias("token"))
    return rarest.withColumn("regex", _pattern_to_regex(col("pattern")))


def candidate_rules(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each ``target`` to the rules indexed by any of its tokens."""
    index = staged(index_rules(rules, targets))
    # Frequent tokens rarely have a rule, so filter them out before they can skew the shuffle.
    tokens = filter_by_keys(_url_tokens(targets), col("token"), index.select("token"))
    return tokens.join(index, "token")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and ``verdict``.

    ``rules`` has a ``rule`` name, a ``pattern``, a ``verdict`` and a ``priority``; rows with a null
    in any of them are ignored. The highest-priority matching rule applies. Ties prefer ``block``
    over ``allow``, then the name that sorts last. If nothing matches, the rule is null and the
    verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path continues to ``?`` or ``#`` and keeps its case. Both are empty for a null URL or one
    without ``://``. All input rows are returned, and duplicate URLs are evaluated only once.
    """
    url = coalesce("url", lit(""))
    host, path, query = (regexp_extract(url, _URL, group) for group in (1, 2, 3))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    target = concat(host, path, query)

    targets = staged(pages.select(target.alias("target")).distinct())
    matches = candidate_rules(rules, targets).filter(
        regexp_instr("target", col("regex")) > 0
    )
    best = F.max(struct("priority", "verdict", "rule"))
    join_key = private_name("target")
    match_col = private_name("winner")
    best_rules = staged(
        matches.groupBy(col("target").alias(join_key)).agg(best.alias(match_col))
    )

    joined = pages.withColumn(join_key, target).join(best_rules, join_key, "left")
    verdict = coalesce(col(match_col).verdict, lit(default))
    new_columns = {
        "host": host,
        "path": path,
        "rule": col(match_col).rule,
        "verdict": verdict,
    }
    return joined.withColumns(new_columns).drop(join_key, match_col)
