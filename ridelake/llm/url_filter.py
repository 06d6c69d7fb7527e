"""URL filtering: explicit rules first, then trust that spreads over links between hosts.

Rules allow or block a host and path with everything below them. Pages that no
rule fits are judged by their host: trust flows from hosts with allowed pages
along links, distrust flows from hosts with blocked pages against them (who
links to a blocked host is suspect). Both are personalised PageRanks on the
table of links between hosts, scaled so that each allowed or blocked page
brings in one unit.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables

DAMPING = 0.85
# A round that moves less than this share of all units is the last. Damping brings every graph there, in 43 rounds at most.
TOLERANCE = 0.001
# A host is blocked if its distrust exceeds its trust by more than this for each of its pages.
BLOCK_MARGIN = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""

Rule = tuple[str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(hosts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per host that some rule covers: those rules, the longest first."""
    rows = [{"verdict": verdict, "rule": rule, "covers": rule.partition("/")[0], "under": "/" + rule.partition("/")[2]} for verdict, rule in rules]
    schema = "array<struct<verdict:string,rule:string,covers:string,under:string>>"
    table = hosts.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    covered = hosts.select("host", F.explode(parents).alias("covers")).join(table, "covers")
    rule = F.struct((-F.char_length("rule")).alias("order"), "rule", "under", "verdict")
    return covered.groupBy("host").agg(F.sort_array(F.collect_list(rule)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (src, dst) and on how many pages they occur; relative links stay on their host."""
    targets = F.array_distinct(F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK), 1))
    found = pages.select("host", F.explode(targets).alias("dst")).select(F.col("host").alias("src"), F.translate("dst", _UPPER, _LOWER).alias("dst"))
    return found.where("src != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("pages"))


def spread_trust(seeds: DataFrame, links: DataFrame, tables: WorkTables) -> DataFrame:
    """Per host reached: ``trust`` and ``distrust``, from the seeds' own (columns host, trust, distrust)."""
    kinds = F.explode(F.array(
        F.struct(F.lit(True).alias("good"), F.col("src").alias("giver"), F.col("dst").alias("host")),
        F.struct(F.lit(False).alias("good"), F.col("dst").alias("giver"), F.col("src").alias("host")),
    ))
    steps = links.select("pages", kinds.alias("step")).select("pages", "step.*")
    given = steps.groupBy("good", "giver").agg(F.sum("pages").alias("total"))
    steps = tables.keep(steps.join(given, ["good", "giver"]).select("good", "giver", "host", (F.col("pages") / F.col("total")).alias("share")), "steps")
    units = F.explode(F.array(
        F.struct(F.lit(True).alias("good"), F.col("trust").cast("double").alias("units")),
        F.struct(F.lit(False).alias("good"), F.col("distrust").cast("double").alias("units")),
    ))
    moving = seeds.select("host", units.alias("own")).select("host", "own.*").where("units > 0")
    arrived, start = [moving], moving.agg(F.sum("units")).first()[0] or 0.0
    still = start
    while still > TOLERANCE * start:
        moving = (
            moving.withColumnRenamed("host", "giver").join(steps, ["good", "giver"])
            .groupBy("host", "good").agg((DAMPING * F.sum(F.col("units") * F.col("share"))).alias("units"))
        )
        moving = tables.keep(moving, f"round-{len(arrived)}")
        arrived.append(moving)
        still = moving.agg(F.sum("units")).first()[0] or 0.0
    everything = arrived[0]
    for part in arrived[1:]:
        everything = everything.unionByName(part)
    good = F.col("good")
    return everything.groupBy("host").agg(F.sum(F.when(good, F.col("units")).otherwise(0)).alias("trust"), F.sum(F.when(~good, F.col("units")).otherwise(0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row: page_id, host, path, the rule that fits (or null), verdict, and the host's trust and distrust.

    Of several rules the longest wins. A url that is null or has no ``://`` has
    an empty host, which no rule fits and no link reaches; it is allowed, like
    every host of which nothing bad is known. Repeated rows are judged alike.
    """
    tables = WorkTables(pages.sparkSession, "url-trust")
    url = F.col("url").cast("string")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    hosts = tables.keep(parts.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    fitting = F.filter("rules", lambda rule: F.startswith("path", rule["under"]))
    ruled = parts.join(_rule_table(hosts, rules), "host", "left").withColumn("fit", F.get(fitting, F.lit(0)))
    ruled = tables.keep(ruled.select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruling")), "ruled")

    seeds = ruled.where("ruling is not null").groupBy("host").agg(F.count_if(F.col("ruling") == "allow").alias("trust"), F.count_if(F.col("ruling") == "block").alias("distrust"))
    spread = spread_trust(seeds, host_links(pages.select(url_host(url).alias("host"), "html")), tables)
    bad = F.col("distrust") - F.col("trust") > BLOCK_MARGIN * F.col("pages")
    standing = hosts.join(spread, "host").select("host", "trust", "distrust", bad.alias("bad"))
    judged = ruled.join(standing, "host", "left").na.fill(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("bad"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), "trust", "distrust")
