"""URL allow and block rules, given as a small mapping or, for large blocklists, a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    max_by,
    md5,
    regexp_count,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tastemill.llm.columns import ascii_lower
from tastemill.operators.joins import splittable
from tastemill.session import materialize

Rules = Mapping[str, str] | DataFrame

VERDICTS = ("allow", "block")


def with_matching_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``fitting``, the ``rule`` and ``verdict`` that best match each ``host`` and ``path``.

    A mapping compiles to a single expression and needs no shuffle. A DataFrame is joined, at a cost
    per URL that does not grow with the number of rules. Both give the same result.
    """
    if not isinstance(rules, DataFrame):
        return df.withColumn("fitting", _first_matching_rule(rules))
    keyed = df.withColumn("place", md5(concat("host", "path")))
    return keyed.join(
        splittable(_join_longest_match(keyed, rules)), "place", "left"
    ).drop("place")


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    if set(rules.values()).difference(VERDICTS):
        raise ValueError("a rule must say allow or block")
    host = concat(lit("."), "host")
    path = col("path")
    case_expr = when(lit(False), lit(None).cast("struct<verdict:string,rule:string>"))
    for rule in sorted(rules, key=lambda rule: (-len(rule), -len(rule.split("/")[0]))):
        domain = rule.split("/")[0]
        host_matches = host.endswith(ascii_lower(lit(f".{domain}")))
        result = struct(lit(rules[rule]).alias("verdict"), lit(rule).alias("rule"))
        case_expr = case_expr.when(
            host_matches & path.startswith(rule.removeprefix(domain)), result
        )
    return case_expr


def _join_longest_match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching rule by joining on host suffix and path prefix.

    The path is truncated to each distinct prefix length among the domain's rules, so even a domain
    with a million rules costs its URLs one lookup per length rather than one per rule.
    """
    parsed_rules = materialize(_parse_rules(rules))
    max_labels = parsed_rules.agg(F.max(_num_labels("domain"))).first()[0] or 1
    prefix_lengths = parsed_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    suffixes = transform(
        sequence(lit(1), least(_num_labels("host"), lit(max_labels))),
        lambda num_labels: call_function(
            "substring_index", col("host"), lit("."), -num_labels
        ),
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    precedence = struct(F.length("fitting.rule"), F.length("domain"))
    return (
        urls.select("place", "path", explode(suffixes).alias("domain"))
        .join(splittable(prefix_lengths), "domain")
        .select("place", "domain", explode(array_distinct(prefixes)).alias("prefix"))
        .join(splittable(parsed_rules), ["domain", "prefix"])
        .groupBy("place")
        .agg(max_by("fitting", precedence).alias("fitting"))
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse rules into one row per ``domain`` and path ``prefix``, preferring block on conflict."""
    rules = rules.select("rule", "verdict").dropna()
    if not rules.where(~col("verdict").isin(*VERDICTS)).isEmpty():
        raise ValueError("a rule must say allow or block")
    domain = substring_index("rule", "/", 1)
    prefix = substr("rule", F.length(domain) + 1)
    grouped = rules.groupBy(ascii_lower(domain).alias("domain"), prefix.alias("prefix"))
    return grouped.agg(F.max(struct("verdict", "rule")).alias("fitting"))


def _num_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
