"""URL filter: rules by host and path, and link-graph trust for the hosts no rule covers.

Hosts that allow rules cover are trusted seeds, hosts that block rules cover
are distrusted seeds. Every covered page weighs the same, whichever rule covers it.
Trust is a personalised PageRank along the host edges; distrust runs against
them, since a host that links to blocked hosts is suspect itself. A host is
blocked when distrust makes up at least ``threshold`` of what reaches it. That
is well above one half, so that hosts with both kinds of pages stay allowed.

Host edges are the absolute links in the pages' HTML, counted per pair of
hosts, and the tie between a host and its parent domain in both directions,
which also reaches hosts that only link within themselves. Ties end at the
domain that someone registered: ``a.co.uk`` and ``b.co.uk`` are strangers, and
numeric addresses have no parent.

Urls without ``://`` and null urls have an empty host and path; hosts that no
seed reaches, the empty one included, are allowed. Repeated pages are judged
alike. Null HTML has no links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

DAMPING = 0.7
TOLERANCE = 1e-3
THRESHOLD = 0.75
# Below a two-letter country domain these labels are open to everyone, as in co.uk or com.au.
SHARED_LABELS = ["ac", "co", "com", "edu", "gob", "gov", "govt", "gv", "mil", "ne", "net", "nom", "or", "org", "sch"]
NUMERIC = r"^[0-9.]+(:[0-9]*)?$"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def match_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest fitting rule to rows with ``host`` and ``path``."""
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))

    def first(value) -> Column:
        tests = [F.when(_fits(r), F.lit(value(r))) for r in longest_first]
        return F.coalesce(*tests) if tests else F.lit(None).cast("string")

    return pages.withColumn("rule", first(lambda r: r.text)).withColumn("rule_verdict", first(lambda r: r.verdict))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between hosts, from rows with ``host`` and ``html``."""
    links = (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
        .select(F.col("host").alias("src"), lower_ascii(F.col("dst")).alias("dst"))
        .filter("src != '' and src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    hosts = pages.select("host").unionByName(links.select(F.col("dst").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    country = F.element_at(labels, -1).rlike("^[a-z]{2}(:[0-9]*)?$")
    suffix = F.when(country & F.try_element_at(labels, F.lit(-2)).isin(SHARED_LABELS), 2).otherwise(1)
    # Every domain above a host, down to the registered one: a.b.example.org, b.example.org, example.org.
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels) - suffix), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    below_registered = (F.size(labels) > suffix + 1) & ~F.col("host").rlike(NUMERIC)
    chains = hosts.filter(below_registered).select(above.alias("chain"))
    ties = chains.select(F.explode(F.arrays_zip(
        F.slice("chain", F.lit(1), F.size("chain") - 1).alias("src"),
        F.slice("chain", F.lit(2), F.size("chain") - 1).alias("dst"),
    )).alias("tie")).select("tie.src", "tie.dst").distinct()
    both = ties.unionByName(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        links.unionByName(both.withColumn("weight", F.lit(1.0)))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of every node that the seeds reach: ``kind, host, score``.

    ``edges`` has ``kind, src, dst, weight`` and ``seeds`` has ``kind, host,
    score``; kinds spread side by side in one pass. What reaches a node without
    edges stays there. Steps go on until the last one added at most
    ``tolerance`` of its score to every node. The measure is relative because
    far nodes have tiny scores; a node reached for the first time owes its
    whole score to the last step, so none is left out.
    """
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    shares = stored(
        edges.join(out, ["kind", "src"]).select("kind", "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share"))
    )
    start = stored(seeds.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"), F.lit(0.0).alias("added")))
    scores = start.withColumn("added", F.col("score"))
    while not scores.filter(F.col("added") > tolerance * F.col("score")).isEmpty():
        for _ in range(4):
            moved = (
                scores.withColumnRenamed("host", "src")
                .join(shares, ["kind", "src"])
                .select(
                    "kind",
                    F.col("dst").alias("host"),
                    (F.col("score") * F.col("share")).alias("score"),
                    (F.col("added") * F.col("share")).alias("added"),
                )
            )
            scores = (
                moved.unionByName(start)
                .groupBy("kind", "host")
                .agg(F.sum("score").alias("score"), F.sum("added").alias("added"))
            )
        scores = stored(scores)
    return scores.drop("added")


def host_distrust(matched: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Share of distrust in what reaches each host: ``host, distrust``.

    ``matched`` has ``host, html, rule_verdict`` per page.
    """
    forward = stored(host_edges(matched))
    backward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    edges = forward.withColumn("kind", F.lit("allow")).unionByName(backward.withColumn("kind", F.lit("block")))
    seeds = (
        matched.filter(F.col("rule_verdict").isNotNull())
        .groupBy(F.col("rule_verdict").alias("kind"), "host")
        .agg(F.count("*").cast("double").alias("score"))
    )
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)) for k in ("allow", "block")}
    return (
        spread(edges, seeds, damping, tolerance)
        .groupBy("host")
        .agg((of["block"] / (of["allow"] + of["block"])).alias("distrust"))
    )


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    threshold: float = THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Verdict per page: ``page_id, host, path, rule, verdict, distrust``."""
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    matched = match_rules(parsed, rules)
    distrust = stored(host_distrust(matched, damping, tolerance))
    by_method = F.when(F.col("distrust") >= threshold, "block").otherwise("allow")
    return matched.join(distrust, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_method).alias("verdict"), "distrust"
    )
