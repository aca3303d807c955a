"""URL rules matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path, and fits that host and all its
subdomains. Each URL is expanded into the (host suffix, path prefix) expressions
a rule could have, the expressions meet the rules in an equi-join on a short
hash prefix, and full digests confirm the match. The longest fitting rule
decides; between equal lengths the longer host, then ``block``.

Only the (host labels, path length) shapes that occur among the rules are
expanded, so a URL costs a few expressions however long it is. Everything runs
as DataFrame expressions.

A null URL and one without ``://`` have an empty host and path, and fit no rule.
Rules without a host are ignored. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _prefix(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or
    block). URLs that no rule fits get ``default``. Columns of ``pages`` that
    have one of the four names are replaced.
    """
    rules = rules.where("host <> ''").select(
        F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    shapes = rules.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()
    shape = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in shapes))
    urls = (
        pages.select(F.col(url_column).alias("url")).where(F.col("url").contains("://")).distinct()
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    )
    usable = F.filter(
        shape.cast("array<struct<labels:int,chars:int>>"),
        lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["chars"] <= F.length("path")),
    )
    expressions = urls.select("url", "host", "path", F.explode(usable).alias("shape")).select(
        "url",
        _digest(
            F.array_join(F.slice(F.split("host", r"\."), -F.col("shape.labels"), F.col("shape.labels")), "."),
            F.substring(F.col("path"), F.lit(1), F.col("shape.chars")),
        ).alias("digest"),
    )
    hashed = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    strength = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    decided = (
        expressions.join(hashed, _prefix(F.col("digest")) == _prefix(F.col("rule_digest")))
        .where("digest = rule_digest")
        .groupBy("url")
        .agg(F.max(strength).alias("winner"))
        .select(F.col("url").alias("decided_url"), "winner")
    )
    joined = pages.join(decided, F.col(url_column) == F.col("decided_url"), "left")
    return joined.withColumns(
        {
            "host": url_host(F.col(url_column)),
            "path": url_path(F.col(url_column)),
            "rule": F.col("winner.rule"),
            "verdict": F.coalesce("winner.verdict", F.lit(default)),
        }
    ).drop("decided_url", "winner")
