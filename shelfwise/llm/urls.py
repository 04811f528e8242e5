"""URL filtering: a list of host and path rules, then association rules mined from labelled URLs.

Everything here is a DataFrame expression or Spark's own FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.storage import stage
from shelfwise.session import work_folder

BLOCK, ALLOW = "block", "allow"
LABEL = "label=block"  # an item that no URL token can equal, as tokens hold no "="


def host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    return F.coalesce(F.expr(f"CASE WHEN instr(`{url}`, '://') > 0 THEN substring(`{url}`, instr(`{url}`, '://') + 3) END"), F.lit(""))


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the columns ``host`` and ``path``, or NULL.

    A rule fits its host and all subdomains where the path starts with its path.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def tokens(url: str = "url") -> Column:
    """Distinct words of a URL's host, path and query; numbers, which name single pages, are left out."""
    words = F.split(F.lower(_after_scheme(url)), "[^\\p{L}\\p{N}_-]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike("^[0-9]+$")))


def mine_rules(labelled: DataFrame, min_urls: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that foretell a blocked URL: tokens, rarest.

    ``labelled`` has ``tokens`` and ``blocked``. A combination is a rule if it is in
    ``min_urls`` blocked URLs and its URLs are blocked with ``min_confidence``,
    however many URLs there are. Exact counts give the rules of one token. FP-growth
    finds longer ones among the tokens that are blocked often enough and are no rule
    themselves; with any other token there is no rule, or none that adds a URL.
    ``rarest`` is the token under which a rule is filed.
    """
    known = stage(labelled.select(F.monotonically_increasing_id().alias("id"), "tokens", "blocked"),
                  work_folder(labelled.sparkSession, "labelled-urls"))
    each = known.select("id", "blocked", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("freq"), F.count_if("blocked").alias("bad"))
    counts = stage(counts.where(F.col("bad") >= min_urls), work_folder(labelled.sparkSession, "url-tokens"))
    alone = F.col("bad") >= min_confidence * F.col("freq")
    single, mixed = counts.where(alone), counts.where(~alone)
    # FP-growth holds its frequent items on every machine anyway; a shuffle by token would send a common one to one task
    baskets = (each.join(F.broadcast(mixed.select("token")), "token").groupBy("id", "blocked")
               .agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1))
    basket = F.when(F.col("blocked"), F.array_append("tokens", F.lit(LABEL))).otherwise(F.col("tokens"))
    baskets = stage(baskets.select(basket.alias("basket")), work_folder(labelled.sparkSession, "url-baskets"))
    rules = single.select(F.array("token").alias("tokens"), F.col("token").alias("rarest"))
    n = baskets.count()
    if n < min_urls:
        return rules
    # half a URL less, so that rounding never asks for one more
    model = FPGrowth(itemsCol="basket", minSupport=(min_urls - 0.5) / n, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == LABEL).where(F.size("antecedent") > 1).select("antecedent")
    filed = (found.select("antecedent", F.explode("antecedent").alias("token")).join(mixed, "token")
             .groupBy("antecedent").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))
    return rules.unionByName(filed.select(F.col("antecedent").alias("tokens"), "rarest"))


def foretold(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct values of ``url`` that hold all tokens of a mined rule, found by each rule's rarest token."""
    filed = rules.select(F.col("rarest").alias("token"), F.col("tokens").alias("wanted"))
    return (urls.select("url", "tokens", F.explode("tokens").alias("token")).join(filed, "token")
            .where(F.size(F.array_except("wanted", "tokens")) == 0).select("url").distinct())


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict (allow or block).

    A listed rule decides first. Other URLs are blocked if a combination mined from
    ``labelled`` (url, blocked) foretells it, else allowed. NULL URLs and URLs
    without ``://`` have an empty host and path and are allowed; repeated URLs are
    judged alike. Without labels nothing is mined.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(tokens().alias("tokens"), "blocked")
    judged = pages.select("page_id", "url", host().alias("host"), path().alias("path")).withColumn("rule", listed_rule(rules))
    blocked = foretold(judged.where("rule IS NULL").select("url", tokens().alias("tokens")), mine_rules(known))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()],
                         F.when(F.col("foretold"), BLOCK), F.lit(ALLOW))
    return (judged.join(blocked.withColumn("foretold", F.lit(True)), "url", "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict")))
