"""URL filter: explicit host and path rules, then empirical-Bayes host reputation.

Labelled page outcomes are counted per host, registered domain and suffix. Each
level's good rate is shrunk towards its parent's through a beta-binomial prior
whose strength is estimated from the spread of the level's own rates, so a host
with few labels takes its domain's rate and a host with many keeps its own. A host
without labels may turn out as good or bad as its domain's hosts do. A page is blocked when even the upper posterior bound of its good rate is below
the wanted rate: hosts without evidence against them stay.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_parquet_table

# IPv4 and IPv6 addresses have no domain but themselves.
ADDRESS, ADDRESSES = r"^([0-9]{1,3}(\.[0-9]{1,3}){3}|\[.*)$", "(address)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


# Suffixes of several labels under which anyone can register a name, by country.
PUBLIC_SUFFIXES = tuple(f"{label}.{country}" for country, labels in {
    "ar": "com edu gob net org", "at": "ac co gv or", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
    "br": "art blog com edu eco gov ind jus net org", "cn": "ac com edu gov net org", "co": "com edu gov net nom org",
    "eg": "com edu gov net org", "es": "com edu gob nom org", "gr": "com edu gov net org", "hk": "com edu gov idv net org",
    "id": "ac co desa go my or sch web", "il": "ac co gov k12 muni net org", "in": "ac co edu firm gen gov ind net org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or sc", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov name net org", "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school",
    "pe": "com edu gob net nom org", "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov info net org",
    "pt": "com edu gov org", "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or",
    "tr": "av bel com edu gen gov k12 net org web", "tw": "com edu gov idv net org", "ua": "com edu gov in net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org", "ve": "co com edu gob net org",
    "vn": "ac com edu gov net org", "za": "ac co gov net nom org school web",
}.items() for label in labels.split())


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest fitting rule's text and verdict; fields are NULL without one.

    Rules are configuration, so they are compiled into one expression. Of
    equally long rules the blocking one wins, then the first in text order.
    """
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host + r.path))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))

    def add(rest: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                     F.lit(rule.verdict).alias("verdict"))).otherwise(rest)

    return reduce(add, reversed(order), none)


def with_site_levels(pages: DataFrame, public_suffixes: tuple[str, ...] = PUBLIC_SUFFIXES) -> DataFrame:
    """Add ``site`` (host without port), ``suffix`` and ``domain`` (the suffix and one label more).

    The suffix is the longest of ``public_suffixes`` that the site ends in, else its last label.
    An IP address is its own domain.
    """
    by_labels = {}
    for name in public_suffixes:
        by_labels.setdefault(name.count(".") + 1, []).append(name)
    labels = F.lit(1)
    for n in sorted(by_labels):
        labels = F.when(F.substring_index("site", ".", -n).isin(by_labels[n]), n).otherwise(labels)
    address = F.col("site").rlike(ADDRESS)
    return (pages.withColumn("site", F.regexp_replace("host", r":[0-9]*$", ""))
            .withColumn("_labels", labels)
            .withColumn("domain", F.when(address, F.col("site")).otherwise(F.expr("substring_index(site, '.', -_labels - 1)")))
            .withColumn("suffix", F.when(address, ADDRESSES).otherwise(F.expr("substring_index(site, '.', -_labels)")))
            .drop("_labels"))


def _prior_strength(groups: DataFrame) -> float:
    """Beta-binomial prior strength from groups' labels ``n``, ``good`` and parent rate ``prior``.

    Moment estimate of the correlation of outcomes within a group, held between
    1 and 10,000 prior labels.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2).alias("seen"),
        F.sum(spread).alias("within"), F.sum(spread * (F.col("n") - 1)).alias("pairs")).first()
    if not row["pairs"]:
        return 10.0
    correlation = (row["seen"] - row["within"]) / row["pairs"]
    return min(1e4, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1e4


def upper_bound(rate: Column, labels: Column, z: float) -> Column:
    """Upper bound at ``z`` standard deviations of a beta posterior with a mean of ``rate`` and so many ``labels``, prior ones included."""
    return F.least(F.lit(1.0), rate + z * F.sqrt(rate * (1 - rate) / (labels + 1)))


def site_reputation(outcomes: DataFrame, z: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame, float, float]:
    """Posterior good rates of sites, domains and suffixes, the overall rate and the strength of a site's prior.

    ``outcomes`` has ``site``, ``domain``, ``suffix`` and ``good`` (0 or 1; NULL
    is not a label). Each returned table has its key and ``rate``, that of the sites
    also ``upper``, the rate's upper bound at ``z`` standard deviations.
    """
    counts = (outcomes.where(F.col("good").isNotNull()).groupBy("suffix", "domain", "site")
              .agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    total = counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5

    def shrunk(groups: DataFrame) -> tuple[DataFrame, float]:
        k = _prior_strength(groups)
        rate = (F.col("good") + k * F.col("prior")) / (F.col("n") + k)
        return groups.withColumn("rate", rate).withColumn("upper", upper_bound(F.col("rate"), F.col("n") + k, z)).drop("prior"), k

    def level(*keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    suffixes, _ = shrunk(level("suffix").withColumn("prior", F.lit(overall)))
    domains, _ = shrunk(level("suffix", "domain").join(
        suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    sites, strength = shrunk(counts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))
    return sites, domains, suffixes, overall, strength


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
               min_good_rate: float = 0.5, z: float = 1.645,
               public_suffixes: tuple[str, ...] = PUBLIC_SUFFIXES) -> DataFrame:
    """Verdict on every page: its longest fitting rule's, else its host's reputation.

    ``pages`` needs ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and
    ``good`` (0 or 1). Repeated pages are judged one by one. A URL that is NULL
    or lacks ``://`` has empty host and path, fits no rule and takes the overall
    rate unless such pages have labels. Hosts without labels take their
    domain's, suffix's or the overall rate, with the uncertainty of a host's prior; pass ``public_suffixes`` to have more or
    other suffixes of several labels than the common ones.

    Returns page_id, host, path, rule, verdict, good_rate (the posterior mean)
    and good_rate_upper. A page that ``outcomes`` labels several times counts as often.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = with_site_levels(parts, public_suffixes)
    labelled = parts.join(outcomes.select("page_id", "good"), "page_id")
    sites, domains, suffixes, overall, strength = site_reputation(labelled, z)

    def named(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, F.col("rate").alias(f"{key}_rate"))

    # One row per host decides, so the pages of a busy host meet one small table.
    hosts = (parts.select("site", "domain", "suffix").distinct()
             .join(sites.select("site", F.col("rate").alias("site_rate"), "upper"), "site", "left")
             .join(named(domains, "domain"), "domain", "left").join(named(suffixes, "suffix"), "suffix", "left")
             .withColumn("good_rate", F.coalesce("site_rate", "domain_rate", "suffix_rate", F.lit(overall)))
             .select("site", "good_rate", F.coalesce("upper", upper_bound(F.col("good_rate"), F.lit(strength), z))
                     .alias("good_rate_upper")))
    by_reputation = F.when(F.col("good_rate_upper") < min_good_rate, "block").otherwise("allow")
    return (parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .join(hosts, "site", "left")
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", by_reputation).alias("verdict"), "good_rate", "good_rate_upper"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every URL of ``pages``; a labelled page is good if its quality is 1 and it is not toxic."""
    labels = read_parquet_table(spark, tables_dir, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return judge_urls(read_parquet_table(spark, tables_dir, "pages"),
                      labels.select(F.col("doc_id").alias("page_id"), good.alias("good")))
