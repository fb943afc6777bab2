"""URL filters: explicit rules, and for all other pages the standing of their host in the link graph.

Trust flows from hosts with allowed pages to the hosts they link to. Distrust flows the other way, from hosts
with blocked pages to those that link to them. Both are personalised PageRank over host edges.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm.texts import saved
from hostwatch.sources import tables as T

ALLOW, BLOCK = "allow", "block"
#: Rule (host and the beginning of the path) to verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: A host is blocked if trust is a smaller share than this of its trust and distrust together.
LEAST_TRUST = 0.25
#: Labels below a country's domain under which anyone can register a name, as in ``co.uk``.
OPEN_LABELS = ["ac", "co", "com", "edu", "gov", "ne", "net", "or", "org"]
DAMPING = 0.8
ROUNDS = 12
#: Rounds whose joins form one job; its result is written before the next.
ROUNDS_A_JOB = 3

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ADDRESS = r"^([0-9.]+|\[.*\])(:[0-9]*)?$"
_LINK = r"""(?i)\shref\s*=\s*["']?(?:[a-z]+:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: F.Column) -> F.Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for NULL and for urls without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": lower_ascii(F.regexp_extract(url, _URL, 1)), "path": F.regexp_extract(url, _URL, 2)})


def matching_rule(rules: dict[str, str]) -> F.Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def host_edges(pages: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``source``, ``target`` and ``weight``: links between hosts, and those of a host with its parent domain.

    ``pages`` has ``host`` and ``html``. A site links its subdomains and is run with them, so a host and the
    domain above it, down to two labels, are joined both ways as if by one link. Sites below a public suffix such as
    ``co.uk`` have nothing in common: those of ``OPEN_LABELS`` are known, others can be named in the column ``suffix`` of
    ``suffixes``. Numeric addresses have no domain above them.
    """
    links = (pages.where("host != ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
             .select(F.col("host").alias("source"), lower_ascii(F.col("target")).alias("target")).where("source != target")
             .groupBy("source", "target").agg(F.count("*").alias("weight")))
    hosts = pages.select("host").distinct().union(links.select("target")).distinct()
    labels = F.split("host", r"\.")
    above = hosts.where((F.size(labels) > 2) & ~F.col("host").rlike(_ADDRESS)).select(F.explode(F.transform(F.sequence(F.lit(0), F.size(labels) - 3), lambda k: F.struct(
        F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("source"),
        F.array_join(F.slice(labels, k + 2, F.size(labels)), ".").alias("target")))).alias("edge")).select("edge.*").distinct()
    above = above.where(~F.col("target").rlike(rf"^({'|'.join(OPEN_LABELS)})\.[a-z]{{2}}$"))
    if suffixes is not None:
        above = above.join(suffixes.select(F.col("suffix").alias("target")), "target", "left_anti").select("source", "target")
    both = above.union(above.select("target", "source")).withColumn("weight", F.lit(1))
    return links.union(both).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def propagated(edges: DataFrame, seeds: DataFrame, folder: str, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``kind``, ``host`` and ``rank`` of random walks that restart at the seeds (``kind``, ``host``, ``share``).

    ``edges`` has ``kind``, ``source``, ``target`` and ``weight``. A walk that comes to a host without links ends.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    steps = saved(edges.join(out, ["kind", "source"]).select("kind", "source", "target", (damping * F.col("weight") / F.col("total")).alias("part")), folder, "steps")
    restart = saved(seeds.select("kind", "host", ((1 - damping) * F.col("share")).alias("rank")), folder, "restart")
    ranks = restart
    for turn in range(1, rounds + 1):
        moved = steps.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
        ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if turn % ROUNDS_A_JOB == 0 or turn == rounds:
            ranks = saved(ranks, folder, f"ranks_{turn}")
    return ranks


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None, folder: str | None = None,
                suffixes: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, the host's ``trust`` and the ``verdict`` of every row.

    Where no rule fits, the page is blocked if its host's share of trust is below ``LEAST_TRUST``. Hosts that
    neither trust nor distrust reaches, among them the empty host of NULL urls, have no share and are allowed.
    NULL html has no links. ``suffixes`` names further public suffixes, see ``host_edges``.
    """
    rules = RULES if rules is None else rules
    folder = folder or T.new_run_dir(pages.sparkSession, "url_trust")
    table = with_host_and_path(pages.select("page_id", "url", "html"))
    judged = table.withColumn("rule", matching_rule(rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(kind)) for rule, kind in rules.items()), F.lit(None).cast("string"))
    ruled = judged.select("host", verdict.alias("kind")).where("kind is not null").groupBy("kind", "host").agg(F.count("*").alias("pages"))
    totals = ruled.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = ruled.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("share"))
    forward = saved(host_edges(table, suffixes), folder, "edges")
    edges = forward.select(F.lit(ALLOW).alias("kind"), "source", "target", "weight").union(
        forward.select(F.lit(BLOCK), "target", "source", "weight"))
    ranks = propagated(edges, seeds, folder)
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg((total(ALLOW) / F.sum("rank")).alias("trust"))
    return (judged.drop("html", "url").join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", "trust", F.coalesce(verdict, F.when(F.col("trust") < LEAST_TRUST, BLOCK), F.lit(ALLOW)).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule, trust and verdict of every page."""
    return judge_pages(T.read_table(spark, root, "pages"))
