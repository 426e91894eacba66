"""URL allow and block rules by a sort-merge range join.

A rule names a host and a path prefix and holds for the host's subdomains too.
Written as reversed host labels followed by the path, a rule covers one
interval of keys, and intervals either nest or lie apart. Rules and URLs are
sorted together; while sweeping over them, the stack of the last rule that
began holds every rule that can still be active, so the innermost active rule
is found without comparing URLs with rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored

RULES_SCHEMA = "host string, path string, verdict string"

# Verdicts for the page table: most of .com is wanted, some language editions are not.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]

PAGE_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rests AS (
    SELECT page_id, row_number() OVER () AS row,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
parts AS (
    SELECT page_id, row, regexp_extract(rest, '^([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests),
fits AS (
    SELECT row, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
           arg_max(r.verdict, length(r.host || r.path)) AS verdict
    FROM parts p JOIN rules r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    GROUP BY row)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fits USING (row)
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty without a "://"."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels, a slash, and the path. Hosts hold no slash, so a key starts with the keys of its rules."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule with the rules around it, outermost first."""
    keyed = (rules.where("host IS NOT NULL AND path IS NOT NULL")
             .select(_key(F.split("host", r"\."), F.col("path")).alias("key"),
                     F.concat("host", "path").alias("rule"), "verdict")
             .groupBy("key").agg(F.first("rule").alias("rule"), F.max("verdict").alias("verdict")))
    # Only prefixes as long as some rule can be rules themselves.
    lengths = keyed.agg(F.collect_set(F.length("key")).alias("lengths"))
    prefixes = (keyed.crossJoin(F.broadcast(lengths))
                .select("key", F.explode(F.filter("lengths", lambda n: n <= F.length("key"))).alias("n"))
                .select(F.col("key").alias("inner_key"), F.substring("key", F.lit(1), F.col("n")).alias("key")))
    return (prefixes.join(keyed, "key").groupBy(F.col("inner_key").alias("key"))
            .agg(F.array_sort(F.collect_list(F.struct(F.length("key").alias("n"), "key", "rule", "verdict")))
                 .alias("stack")))


def match_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` of the longest fitting rule for each distinct host and path that any rule fits."""
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1)))),
                          lambda n: F.slice(labels, -n, n))
    points = (targets.select("host", "path", F.explode(endings).alias("ending"))
              .select("host", "path", _key(F.col("ending"), F.col("path")).alias("key")))
    swept = points.withColumn("is_url", F.lit(True)).unionByName(
        _rule_stacks(rules).withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    swept = stored(swept.repartitionByRange("key", "is_url", "host")
                   .withColumn("block", F.spark_partition_id()), "url-rules")
    # One row for each sorted block: the last rule that began before it.
    ends = swept.groupBy("block").agg(F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("stack"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("block", F.last("stack", True).over(before).alias("carried"))
    so_far = Window.partitionBy("block").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    latest = (swept.withColumn("stack", F.last("stack", True).over(so_far)).where("is_url")
              .join(F.broadcast(carried), "block"))
    active = F.filter(F.coalesce("stack", "carried"), lambda r: F.startswith(F.col("key"), r.key))
    found = latest.select("host", "path", F.try_element_at(active, F.lit(-1)).alias("fit")).where("fit IS NOT NULL")
    best = found.groupBy("host", "path").agg(
        F.max_by("fit", F.struct(F.length(F.col("fit.rule")), F.length(F.col("fit.key")))).alias("fit"))
    return best.select("host", "path", "fit.rule", "fit.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page: its id, host, path, the longest fitting rule (or null) and the verdict.

    A rule (host, path, verdict) fits its host and all subdomains when the
    URL's path starts with the rule's; the longest rule, host and path
    together, wins. Pages without a fitting rule get ``default``. A null URL or
    one without "://" has an empty host and path, which no rule fits. Repeated
    pages are judged each; of repeated rules the greatest verdict holds, so
    "block" beats "allow".
    """
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    urls = pages.select(id_col, host.alias("host"), path.alias("path"))
    fits = match_rules(urls.select("host", "path").where("host != ''").distinct(), rules)
    return urls.join(fits, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The pages whose URL is allowed, columns unchanged."""
    blocked = (judge_urls(pages.select(url_col).distinct(), rules, id_col=url_col, url_col=url_col)
               .where("verdict = 'block'").select(url_col))
    return pages.join(blocked, url_col, "left_anti").select(*pages.columns)


def page_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAGE_RULES, RULES_SCHEMA)
