"""Judge URLs by host and path prefix rules: a sorted sweep, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.session import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SWEEP_ROWS = 200_000
#: The site policy in force: (verdict, host, path prefix).
SITE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))


def url_host(url: str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z folded; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: str) -> Column:
    """Host labels from the top domain down, each closed by a dot: `a.b.com` is `com.b.a.`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def with_stacks(rules: DataFrame) -> DataFrame:
    """Rules of (group, start, value) as (group, start, stack).

    `stack` lists the (size, start, value) of all rules of the group whose `start` is a
    prefix of this one's, itself included, shortest first: what a sweep in the order of
    `start` has open once it has passed this rule.
    """
    own = rules.select("group", "start", F.struct(F.length("start").alias("size"), "start", "value").alias("rule"))
    prefixes = F.transform(F.sequence(F.lit(0), F.length("start")), lambda n: F.substring(F.col("start"), F.lit(1), n))
    return (own.select("group", F.col("start").alias("inner"), F.explode(prefixes).alias("start")).join(own, ["group", "start"])
            .groupBy("group", "inner").agg(F.sort_array(F.collect_list("rule")).alias("stack")).withColumnRenamed("inner", "start"))


def sweep(points: DataFrame, rules: DataFrame, group: Column, at: Column) -> DataFrame:
    """`points` with `open`, the stack of the rules of their `group` whose interval holds the point `at`.

    All strings that begin with a rule's `start` are one interval of the sorted strings.
    So points and rules are sorted together, and the last rule opened before a point
    brings the stack of those open then; the ones that end before the point are closed.
    A group with many points is swept in several parts, each with all its rules and at
    least as many points, so the rules are copied no more often than there are points.
    """
    columns = points.columns
    points = points.withColumn("group", group).withColumn("start", at)
    stacks = with_stacks(rules)
    ruled = stacks.groupBy("group").agg(F.count("*").alias("_rules"))
    parts = (points.groupBy("group").count().join(ruled, "group")
             .select("group", F.ceil(F.col("count") / F.greatest(F.lit(SWEEP_ROWS), "_rules")).cast("int").alias("parts")))
    dealt = points.join(parts, "group").withColumn("part", F.pmod(F.xxhash64(*columns), F.col("parts")).cast("int"))
    opened = stacks.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = (dealt.select("group", "part", "start", F.lit(1).alias("turn"), F.struct(*columns).alias("point"))
            .unionByName(opened.select("group", "part", "start", F.lit(0).alias("turn"), "stack"), allowMissingColumns=True))
    so_far = Window.partitionBy("group", "part").orderBy("start", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.filter(F.last("stack", ignorenulls=True).over(so_far), lambda r: F.startswith(F.col("start"), r["start"]))
    return rows.withColumn("open", still_open).filter("turn = 1").select("point.*", "open")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL of (page_id, url).

    A rule of (verdict, host, path) fits its host and all subdomains if the URL's path
    starts with the rule's path.  With host labels reversed, a host and its subdomains
    are one interval of the sorted hosts, and the paths below a rule one of the sorted
    paths.  A first sweep finds the hosts with rules around each URL's host, a second one
    the rules of these hosts around its path.  The longest text of host and path wins; of
    rules with equal host and path the one with the first verdict in alphabetical order.

    Returns page_id, host, path, rule (host and path joined, null if none fits) and
    verdict (`default` without a rule), one row per row of `pages`, repeated ones too.  A
    null URL, or one without `://`, has empty host and path and no rule.  Further columns
    of `pages` are left out.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    known = (rules.groupBy(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.min("verdict").alias("verdict")).withColumn("site", reversed_host("host")))
    top = lambda site: F.substring_index(site, ".", 1)
    sites = known.select(top("site").alias("group"), F.col("site").alias("start"), F.lit(None).cast("string").alias("value")).distinct()
    paths = known.select(F.col("site").alias("group"), F.col("path").alias("start"),
                         F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("value"))

    # equal host and path get equal answers: sweep each once
    places = urls.select("host", "path").distinct().filter(F.col("host") != "")
    around = sweep(places, sites, top(reversed_host("host")), reversed_host("host"))
    reached = around.select("host", "path", F.explode("open.start").alias("site"))
    found = (sweep(reached, paths, F.col("site"), F.col("path"))
             .select("host", "path", F.try_element_at("open", F.lit(-1))["value"].alias("best")).filter("best is not null")
             .groupBy("host", "path").agg(F.max(F.struct(F.length("best.rule").alias("size"), "best.rule", "best.verdict")).alias("best")))
    return (urls.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL of `pages` under the site policy: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    rules = F.array(*(F.struct(F.lit(verdict).alias("verdict"), F.lit(host).alias("host"), F.lit(path).alias("path"))
                      for verdict, host, path in SITE_RULES))
    return judge_urls(pages, spark.range(1).select(F.inline(rules)))
