"""Allow and block lists for web addresses, matched by hash.

Every address is expanded into host suffixes and path prefixes (``a.b.org/x/y`` gives
``org/``, ``b.org/x`` and so on), cut to the shapes that occur among the rules. The
expressions meet the rules in an equi-join on a short hash prefix, full digests settle
the collisions, and of all rules that fit the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join uses; eight make 32 bits.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, labels: Column, lengths: Column) -> Column:
    """Each host suffix with each path prefix, of as many labels and characters as ``labels`` and ``lengths`` list."""
    parts = F.split(host, r"\.", -1)
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(s.alias("host"), p.alias("path")))))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """One verdict per row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``: a rule fits its host and all its
    subdomains where the address's path starts with the rule's. The rule with the longest
    host and path wins; of equally long ones a blocking rule, then the first by name.
    Addresses that no rule fits get ``default``. A null address, or one without ``://``, has
    an empty host and path. Repeated rows and null ids are kept; other columns are ignored.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.lower("verdict").alias("verdict"), F.concat("host", "path").alias("rule"), digest(F.col("host"), F.col("path")).alias("digest"),
        F.size(F.split("host", r"\.", -1)).alias("n_labels"), F.length("path").alias("n_path"),
    )
    # a few numbers, however many rules there are
    shapes = rules.agg(F.collect_set("n_labels"), F.collect_set("n_path")).first()
    labels, lengths = (F.array(*map(F.lit, sorted(found))).cast("array<int>") for found in shapes)
    pages = pages.select(pages[id_column].alias("page_id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    addresses = pages.groupBy("host", "path").agg(F.lit(1).alias("one"))
    fits = (
        addresses.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), labels, lengths)).alias("e"))
        .select("host", "path", digest(F.col("e.host"), F.col("e.path")).alias("full"))
        .withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS))
        .join(rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)), "prefix")
        .where("full = digest")
    )
    rank = F.struct(-F.length("rule"), F.col("verdict") != "block", "rule", "verdict")
    best = fits.groupBy("host", "path").agg(F.min(rank).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
