"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression together with the words that any URL it matches must hold.
The rule is filed under the rarest of these words, counted over the URLs at hand.  A URL's own
words then fetch the few rules that could match, and only those run their expression.  All of
it is DataFrame functions; each different host and path is judged once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table, split_join

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path, joined; ``words`` are whole words of every match, lower case.

    Of several matching rules the one with the highest ``rank`` decides.  Only rules with a ``name`` are reported.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int = 0
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start as given; the longest site wins."""
    whole = site if re.search(r"[^a-zA-Z0-9]$", site) else re.sub(r"[a-zA-Z0-9]+$", "", site)  # a last word may go on
    return Rule(f"^([^/]*\\.)?{re.escape(site)}", tuple(re.findall("[a-z0-9]+", whole.lower())), verdict, len(site), site)


def word_rule(words: str, verdict: str = "block") -> Rule:
    """A rule for URLs with these words in a row, joined by any signs or none but a slash."""
    parts = re.findall("[a-z0-9]+", words.lower())
    return Rule("(?i)(^|[^a-z0-9])" + "[^a-z0-9/]+".join(parts) + "($|[^a-z0-9])", tuple(parts), verdict)


#: Public bodies, schools and international organisations may name themselves after a trade: the state's lottery or telemetry.
PUBLIC_HOSTS = r"\.(?:gov|mil|edu|int)(?:\.[a-z]{2})?(?:[:/]|$)"


def host_rule(words: str, verdict: str = "block", unless: str = "") -> Rule:
    """A rule for hosts with these words in a row, joined by any signs, but for `PUBLIC_HOSTS` and those that match ``unless``."""
    parts = re.findall("[a-z0-9]+", words.lower())
    spared = f"(?![^/]*(?:{'|'.join(filter(None, (PUBLIC_HOSTS, unless)))}))"
    return Rule(f"^{spared}([^/]*[^a-z0-9/])?" + "[^a-z0-9/]+".join(parts) + "($|[^a-z0-9])", tuple(parts), verdict)


#: What decides where no site rule fits: offers that spam sites put into their addresses, also into paths.
SPAM_WORDS = tuple(word_rule(w) for w in (
    "spam farm", "link farm", "cheap pills", "free slots", "payday loans", "replica watches", "adult cams", "keygen", "torrent download",
))
#: Words that tell a host's trade.  In a path they may as well be a subject, so only hosts are judged by them.
PHARMACY_HOSTS = tuple(host_rule(w) for w in ("online pharmacy", "onlinepharmacy", "viagra", "cialis", "cheap meds"))
BETTING_HOSTS = tuple(host_rule(w) for w in (
    "bet", "bets", "betting", "freebet", "freebets", "sportsbet", "sportsbetting", "sportsbook", "bookmaker", "bookmakers", "bookie", "bookies", "gambling",
    "casino", "casinos", "onlinecasino", "poker", "onlinepoker", "roulette", "blackjack", "baccarat", "slots", "jackpot", "lottery", "lotto", "wagering",
    "apuestas", "casas de apuestas", "sportwetten", "wetten", "paris sportifs", "parissportifs", "scommesse",
))
TRACKING_HOSTS = (host_rule("ad", unless=r"\.ad(?:[:/]|$)"),) + tuple(host_rule(w) for w in (  # .ad is a country
    "ads", "adserver", "adservers", "adserve", "adserving", "adservice", "adclick", "adclicks", "adnetwork", "adtech", "adtrack", "adtracker", "adtracking",
    "adverts", "advertising", "banners", "popads", "popunder", "clicktrack", "clicktracker", "clicktracking", "click tracker", "click tracking",
    "tracking pixel", "web beacon", "retargeting", "affiliates",  # a bare "tracker" mostly tracks bugs
))
_TEACHING = "educat|learn|literacy|school|college|health|care|social|medic|therap|psych|support"
ADULT_HOSTS = tuple(host_rule(w, unless=_TEACHING) for w in ("adult", "adults", "sex", "sexy", "erotic", "erotica", "nude", "nudes", "escort", "escorts")) + tuple(host_rule(w) for w in (
    "xxx", "porn", "adultvideo", "adultvideos", "adultchat", "porno", "pornos", "pornstar", "pornstars", "freeporn", "hentai", "nsfw", "milf", "camgirl", "camgirls",
    "cam girls", "sexcam", "sexcams", "sexchat", "sexshop", "livesex", "xxxvideo", "xxxvideos", "striptease", "fetish",
))
HOST_WORDS = PHARMACY_HOSTS + BETTING_HOSTS + TRACKING_HOSTS + ADULT_HOSTS
SITES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("rule_id"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.words or ("",))).alias("words"),
                     F.lit(r.verdict).alias("verdict"), F.lit(r.rank).alias("rank"), F.lit(r.name).cast("string").alias("rule")) for i, r in enumerate(rules)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``rule`` is the name of the deciding rule, null if it has none.  Where no rule matches, the verdict is
    ``allow``; so it is for a null URL and one without ``://``, whose host and path are empty.  Repeated rows are
    judged each; an empty table gives no rows.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn("address", F.concat("host", "path"))
    addresses = parts.select("address").distinct()
    # A rule without words is filed under the empty word, which every address has.
    tokens = F.array_union(F.split(F.translate("address", _UPPER, _LOWER), "[^a-z0-9]+"), F.array(F.lit("")))
    words = addresses.select("address", F.explode(F.array_distinct(tokens)).alias("word"))

    table = _rule_table(pages.sparkSession, rules)
    rule_words = table.select("rule_id", F.explode("words").alias("word"))
    counts = words.join(rule_words.select("word").distinct(), "word").groupBy("word").count()
    rarest = rule_words.join(counts, "word", "left").groupBy("rule_id").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word"))
    index = table.drop("words").join(rarest, "rule_id")

    fits = split_join(words, index, "word").filter(F.rlike(F.col("address"), F.col("pattern")))
    best = fits.groupBy("address").agg(F.max(F.struct("rank", F.negative("rule_id").alias("order"), "rule", "verdict")).alias("best"))
    return split_join(parts, best, "address", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL of ``pages`` judged by the site rules and, where none fits, by spam words and words for unwanted trades."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITES + SPAM_WORDS + HOST_WORDS)
