"""Allow and block rules for URLs, matched by a sorted sweep over prefix intervals.

With the host's labels in reverse order, a rule's host and all its subdomains are one
interval of the sorted keys, and so are all paths with one prefix.  Intervals of prefixes are
nested or apart.  A sweep in key order therefore keeps a stack of active rules: the running
sum of interval starts and ends is the stack's height, and the entry at each height is the
last one that started there.  Hosts are swept first, then the paths under each rule's host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import packed, unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Points that one task sweeps; larger groups are dealt to several tasks.
ROWS_PER_TASK = 200_000


def url_host(url: Column) -> Column:
    """Host in lower case: what follows the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path: what follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _dealt(points: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal each group's points to ``spread`` tasks, also those with equal keys."""
    return points.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("point"), F.col("spread")))


def _sweep(points: DataFrame, rules: DataFrame, innermost: bool) -> DataFrame:
    """Pair each point with the rules whose prefix its key starts with.

    ``points`` has columns ``group``, ``key`` and ``point``, ``rules`` has ``group``,
    ``key`` and ``rule``, distinct within a group.  Returns ``point`` and ``rule``; with
    ``innermost`` only the rule with the longest prefix.
    """
    sizes = points.groupBy("group").agg(F.ceil(F.count("*") / ROWS_PER_TASK).alias("spread"))
    dealt = _dealt(points, sizes)
    copied = rules.join(sizes, "group").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1)))
    low, nothing = F.encode("key", "utf-8"), F.lit(None)
    # No UTF-8 text holds the byte FF, so it ends the interval of a prefix.
    starts = copied.select("group", "part", low.alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("step"), "rule", nothing.alias("point"))
    seen = dealt.select("group", "part", low.alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("step"), nothing.alias("rule"), "point")
    ends = copied.select("group", "part", F.concat(low, F.unhex(F.lit("FF"))).alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("step"),
                         nothing.alias("rule"), nothing.alias("point"))
    along = Window.partitionBy("group", "part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = (starts.unionByName(seen).unionByName(ends).withColumn("height", F.sum("step").over(along))
              .where("kind < 2 and height > 0"))
    if not innermost:
        lowest = F.when(F.col("kind") == 1, F.lit(1).cast("long")).otherwise(F.col("height"))
        events = events.withColumn("height", F.explode(F.sequence(lowest, F.col("height"))))
    level = Window.partitionBy("group", "part", "height").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("rule", F.last("rule", ignorenulls=True).over(level)).where("kind = 1").select("point", "rule")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has columns ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the path starts with the rule's path.  The longest fitting rule wins,
    host and path counted together, then the longer host.  Of equal rules, ``block`` wins.
    A page that no rule fits gets ``default``.  A null URL, or one without ``://``, has an
    empty host and path.  Rules with a null or empty host fit nothing.
    """
    url_column = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rows = packed(pages, host=url_host(url_column), path=url_path(url_column))
    rules = (rules.where("host <> ''").groupBy(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict")))
    urls = rows.select("host", "path").where("host <> ''").distinct()

    top = F.substring_index("host", ".", -1).alias("group")
    hosts = urls.select("host").distinct().select(top, _host_key(F.col("host")).alias("key"), F.col("host").alias("point"))
    rule_hosts = rules.select("host").distinct().select(top, _host_key(F.col("host")).alias("key"), F.col("host").alias("rule"))
    parents = _sweep(hosts, rule_hosts, innermost=False).toDF("host", "group")

    paths = urls.join(parents, "host").select("group", F.col("path").alias("key"), F.struct("host", "path").alias("point"))
    rule_paths = rules.select(F.col("host").alias("group"), F.col("path").alias("key"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("name"), "verdict").alias("rule"))
    best = _sweep(paths, rule_paths, innermost=True).groupBy("point").agg(F.max("rule").alias("rule"))
    best = best.select("point.host", "point.path", F.col("rule.name").alias("rule"), F.col("rule.verdict").alias("verdict"))
    judged = rows.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return unpacked(judged, pages.columns, ["host", "path", "rule", "verdict"])
