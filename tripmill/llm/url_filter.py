"""Filter URLs against large allowlists and blocklists, using an inverted index to avoid a cross join.

A *token* is a run of ASCII letters and digits. Each rule lists the tokens that a matching URL must contain and is
indexed by the one that is rarest among the URLs. Joining on a URL's tokens then yields a few candidate rules whose
regexes need to be evaluated. Rules are DataFrame rows, so they do not have to fit on one machine.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import column
from tripmill.llm.documents import broadcast_if_small
from tripmill.scratch import intermediates, materialize

# Added to every URL's tokens as the fallback join key for rules with no required token.
_WILDCARD_TOKEN = ""
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from rows of ``host``, ``path`` and ``action``, named like ``example.com/en/``.

    A rule fits its host and all subdomains, in any letter case, if the URL's path starts with exactly its path. A
    null path fits all paths. Rows without a host or an action are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    return _build_rules(
        sites,
        "site",
        F.concat(host, path),
        regex,
        F.concat(F.lit("."), host, F.lit("/"), path),
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``pattern`` and ``action``, matched case-insensitively in the host, path and query.

    ``*`` matches any text, and ``^`` matches the start, the end or one character other than an ASCII letter or
    digit. A leading ``||`` anchors the pattern to the start of a host label, and a trailing ``|`` anchors it to
    the end. Rows with a null pattern or action are ignored.
    """
    pattern = F.col("pattern")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(
        F.regexp_replace(body, r"\*+", ".*"), F.lit("^"), F.lit(r"(?:\A|\P{Alnum}|\z)")
    )
    prefix = F.when(pattern.startswith("||"), r"(?is)\A(?:[^/?]*\.)?").otherwise(
        "(?is)"
    )
    suffix = F.when(pattern.endswith("|") & (pattern != "||"), r"\z").otherwise("")
    return _build_rules(
        patterns, "pattern", pattern, F.concat(prefix, body, suffix), pattern
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``rule_kind``, and the ``verdict``.

    ``rules`` is a union of ``site_rules`` and ``pattern_rules``. Site rules take precedence over patterns, then
    longer rules over shorter ones, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and the path
    follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. All rows are returned,
    including duplicates, and existing columns with the same names are replaced. Each distinct URL is evaluated once.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    address = F.concat(host, path, F.regexp_extract(url, _URL_PATTERN, 3)).alias(
        "address"
    )
    tokens = F.array_append(
        F.array_distinct(_tokenize(F.col("address"), "[a-z0-9]+")), _WILDCARD_TOKEN
    )

    with intermediates(pages.sparkSession) as checkpoint:
        url_tokens = checkpoint(pages.select(address).distinct()).select(
            "address", F.explode(tokens).alias("token")
        )
        rule_index = broadcast_if_small(
            checkpoint(_build_rule_index(rules, url_tokens))
        )
        candidates = checkpoint(
            url_tokens.join(rule_index, "token").sortWithinPartitions("regex")
        )
        # Unlike ``rlike``, ``regexp_instr`` recompiles the regex only when it differs from the previous row's.
        matches = candidates.filter(F.regexp_instr("address", F.col("regex")) > 0)
        precedence = F.struct(
            F.col("rule_kind") == "site",
            F.length("rule"),
            "action",
            "rule",
            "rule_kind",
        )
        best_matches = materialize(
            matches.groupBy("address").agg(F.max(precedence).alias("best"))
        )

    df = pages.withColumns({"host": host, "path": path}).drop(
        "rule", "rule_kind", "verdict"
    )
    joined = df.select(F.struct(*map(column, df.columns)).alias("row"), address).join(
        best_matches, "address", "left"
    )
    verdict = F.coalesce("best.action", F.lit(default)).alias("verdict")
    return joined.select("row.*", "best.rule", "best.rule_kind", verdict)


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` that occurs in the fewest URLs, breaking ties by longest token."""
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append("tokens", _WILDCARD_TOKEN))
    )
    frequencies = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    grouped_by_rule = rule_tokens.join(frequencies, "token", "left").groupBy(
        "rule", "rule_kind", "action", "regex"
    )
    return grouped_by_rule.agg(F.min_by("token", sort_key).alias("token"))


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, literal: Column
) -> DataFrame:
    """Build rule rows. A token in ``literal`` is required only if it has a non-wildcard delimiter on both sides."""
    action = F.col("action")
    validated_action = F.when(action.isin("allow", "block"), action).otherwise(
        F.raise_error(F.concat(F.lit("an action must be allow or block, not "), action))
    )
    return df.filter(name.isNotNull() & action.isNotNull()).select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        validated_action.alias("action"),
        regex.alias("regex"),
        _tokenize(literal, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])").alias("tokens"),
    )


def _tokenize(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
