"""URL filter: allow and block rules for hosts and paths, looked up in constants.

A rule names a host, which stands for its subdomains too, and the beginning of a path.
All rules that could fit a URL follow from the URL itself: an end of its host and a
beginning of its path. A cascade of Bloom filters over all such keys of the corpus
tells exactly which of them are rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.cascade import cascade
from cuvee.session import stored

# Rules in one set of filters, some 20 MB; a longer list is looked up part by part.
MAX_RULES = 5_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path of a URL; both are empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def labels(host: Column) -> Column:
    """The number of a host's parts between dots."""
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def possible_rules(host: Column, path: Column, shapes: Column) -> Column:
    """All rules of the given shapes that fit a URL, as structs whose order is that of precedence."""
    fits = F.filter(shapes, lambda s: (s["labels"] <= labels(host)) & (s["length"] <= F.char_length(path)))

    def rule(shape: Column) -> Column:
        end = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        key = F.concat(end, F.substring(path, F.lit(1), shape["length"]))
        return F.struct(F.char_length(key).alias("length"), shape["labels"].alias("labels"), key.alias("key"))

    return F.transform(fits, rule)


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict on the ``url`` of every page, by the longest rule that fits it.

    ``rules`` has the columns host, path and verdict, which is ``allow`` or ``block``.
    Returns page_id, host, path, rule (host and path together, or null) and verdict.
    A URL that no rule fits is on no list and allowed. Of fitting rules of the same
    length the one with more host labels wins, and a rule listed with both verdicts
    blocks. Rules without a host, or with a path that doesn't begin with ``/``, fit
    nothing; a null path is empty. Null URLs have an empty host and path. Repeated
    pages are judged each on its own, and empty tables give no rows or no rules.
    """
    host, path = F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))
    listed = stored(
        rules.select(host.alias("host"), path.alias("path"), (F.col("verdict") == "block").alias("blocked"))
        .where(r"host RLIKE '^[^/?#]+$' AND (path = '' OR path LIKE '/%')")
        .groupBy("host", "path").agg(F.max("blocked").alias("blocked"))
        .select(F.concat("host", "path").alias("key"), "blocked", labels(F.col("host")).alias("labels"),
                F.char_length("path").alias("length")), "url-rules")
    shapes = [F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["length"]).alias("length"))
              for r in listed.select("labels", "length").distinct().orderBy("labels", "length").collect()]
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"),
                          F.lit(None).cast("struct<length:int,labels:int,key:string>").alias("best"), F.lit(False).alias("blocked"))
    parts = -(-listed.count() // MAX_RULES)
    for part in range(parts):
        in_part = lambda key: F.pmod(F.xxhash64(key), F.lit(parts)) == part
        some = listed.where(in_part(F.col("key")))
        keys = possible_rules(F.col("host"), F.col("path"), F.array(*shapes))
        universe = judged.select(F.explode(F.transform(keys, lambda k: k["key"])).alias("key")).where(in_part(F.col("key")))
        is_rule = cascade(some, universe)
        is_blocked = cascade(some.where("blocked"), some)
        found = F.array_max(F.filter(keys, lambda k: in_part(k["key"]) & is_rule.holds(k["key"])))
        judged = judged.withColumn("found", found).select(
            "page_id", "host", "path", F.greatest("best", "found").alias("best"),
            F.when(F.col("best").isNull() | (F.col("found") > F.col("best")), is_blocked.holds(F.col("found")["key"]))
            .otherwise(F.col("blocked")).alias("blocked"))
        is_rule.close()
        is_blocked.close()
        if parts > 1:
            judged = stored(judged, "judged-urls")
    return judged.select("page_id", "host", "path", F.col("best")["key"].alias("rule"),
                         F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))
