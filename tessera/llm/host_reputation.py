"""Filter web pages by rules on their address and by the reputation of their host.

The share of good pages of a host is estimated from labelled outcomes. Few outcomes say little, so
each estimate is drawn towards that of the registered domain, that one towards the suffix, and that
one towards all pages. How strongly is learned from how much hosts of one domain (and domains of
one suffix) really differ: a beta-binomial prior fitted by moments.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import join_groups
from tessera.session import checkpoint_root

#: Groups from the widest to the narrowest; every group lies in one group of the level before.
LEVELS = ("all", "suffix", "domain", "host")

#: Common suffixes of two labels, such as ``co.uk``, below which unrelated sites register their domains.
#: Not every registry's: a host below a suffix that is missing here shares its domain with its neighbours.
LONG_SUFFIXES = tuple(
    f"{second}.{country}"
    for country, seconds in {
        "ar": "com edu gob gov int mil net org tur",
        "at": "ac co gv or",
        "au": "asn com edu gov id net org",
        "bd": "ac com edu gov mil net org",
        "br": "adv art blog com eco edu eng gov ind inf jus leg med mil net org tv",
        "cn": "ac com edu gov mil net org",
        "co": "com edu gov mil net nom org",
        "cy": "ac com gov net org",
        "ec": "com edu fin gob gov info med mil net org",
        "eg": "com edu gov mil net org sci",
        "es": "com edu gob nom org",
        "fr": "asso com gouv nom prd tm",
        "gr": "com edu gov net org",
        "hk": "com edu gov idv net org",
        "id": "ac biz co desa go mil my net or sch web",
        "il": "ac co gov idf k12 muni net org",
        "in": "ac co edu firm gen gov ind mil net nic org res",
        "jp": "ac ad co ed go gr lg ne or",
        "ke": "ac co go info me mobi ne or sc",
        "kr": "ac co go hs kg mil ms ne or pe re sc",
        "lk": "ac com edu gov net org sch",
        "mx": "com edu gob net org",
        "my": "biz com edu gov mil name net org",
        "ng": "com edu gov mil mobi name net org sch",
        "nz": "ac co geek gen govt health iwi kiwi maori mil net org parliament school",
        "pe": "com edu gob mil net nom org",
        "ph": "com edu gov mil net ngo org",
        "pk": "biz com edu fam gob gov net org web",
        "pl": "biz com edu gov info net org",
        "pt": "com edu gov int nome org publ",
        "sa": "com edu gov med net org pub sch",
        "sg": "com edu gov net org per",
        "th": "ac co go in mi net or",
        "tr": "av bbs bel biz com dr edu gen gov info k12 name net org pol tel tv web",
        "tw": "club com ebiz edu game gov idv mil net org",
        "ua": "com edu gov in net org",
        "uk": "ac co gov ltd me net nhs org plc police sch",
        "uy": "com edu gub mil net org",
        "ve": "co com edu gob gov info mil net org web",
        "vn": "ac biz com edu gov health info int name net org pro",
        "za": "ac co edu gov law mil net nom org school web",
    }.items()
    for second in seconds.split()
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path as in ``example.com/en/``) that fits, as (rule, verdict), else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's. Rules become
    one expression, so this is meant for lists of up to a few hundred.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def reputations(pages: DataFrame, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """(host, pages, outcomes, good_share, deviation) of every host of ``pages`` (columns ``host`` and ``good``).

    ``good`` is 1, 0 or NULL where a page has no outcome; hosts without any take over what is known
    of their domain. ``good_share`` and ``deviation`` are the mean and standard deviation of the
    posterior. The suffix is the last label of a host, or one of ``long_suffixes`` such as
    ``co.uk``; the registered domain has one label more. Pages without a host form one group.
    """
    checkpoint_root(pages.sparkSession)
    host = F.col("host")
    suffix = F.substring_index(host, ".", -1)
    if long_suffixes:
        # The match that starts first is the longest suffix.
        long = F.regexp_extract(host, rf"\.({'|'.join(map(re.escape, long_suffixes))})$", 1)
        suffix = F.when(long != "", long).otherwise(suffix)
    labels = F.size(F.split(suffix, r"\.")) + 1
    counted = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"), F.count("*").alias("pages"))
    hosts = counted.select(
        F.lit("").alias("all"), suffix.alias("suffix"), F.call_function("substring_index", host, F.lit("."), -labels).alias("domain"), "host", "n", "k", "pages"
    ).checkpoint()

    # Laplace's rule for all pages: one half where there is no outcome at all.
    known = hosts.groupBy("all").agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("mean"))
    for depth in range(1, len(LEVELS)):
        above, level = LEVELS[depth - 1], LEVELS[depth]
        groups = hosts.groupBy(*LEVELS[: depth + 1][-2:]).agg(*[F.sum(c).alias(c) for c in ("n", "k", "pages")])
        weight = _prior_weight(groups, above).scalar()
        a = F.col("k") + weight * F.col("mean")
        b = F.col("n") - F.col("k") + weight * (1 - F.col("mean"))
        posterior = groups.join(known, above).select(level, "n", "pages", a.alias("a"), b.alias("b"))
        mean = F.col("a") / (F.col("a") + F.col("b"))
        known = posterior.select(level, "n", "pages", mean.alias("mean"), F.sqrt(mean * (1 - mean) / (F.col("a") + F.col("b") + 1)).alias("deviation"))
        if level != "host":
            known = known.select(level, "mean")
    return known.select("host", "pages", F.col("n").alias("outcomes"), F.col("mean").alias("good_share"), "deviation")


def _prior_weight(groups: DataFrame, above: str) -> DataFrame:
    """How many outcomes the prior of one level counts for, as a single value.

    Compares how far the shares of groups lie from that of the group above them with what chance
    alone would give. Where that cannot be told (no two groups with outcomes) the weight is 2.
    """
    n, k = F.col("n"), F.col("k")
    total = groups.where("n > 0").groupBy(above).agg(
        F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(k * k / n).alias("kk"), F.sum(n * n).alias("nn"), F.count("*").alias("groups")
    )
    share = k / n
    spread = (F.col("kk") - k * share) / (share * (1 - share))
    told = total.where("groups > 1 AND k > 0 AND k < n")
    sums = told.agg(F.sum(spread).alias("s"), F.sum(F.col("groups") - 1).alias("free"), F.sum(n - F.col("nn") / n).alias("room"))
    # The part of the variance that lies between groups, kept within what a proper prior allows.
    between = F.expr("least(0.99, greatest(0.001, try_divide(s - free, room - free)))")
    return sums.select(F.when(F.expr("room > free"), 1 / between - 1).otherwise(2.0))


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]], least_good: float = 0.5, deviations: float = 1.645,
    id_col: str = "page_id", url_col: str = "url", good_col: str = "good", long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """(id, host, path, rule, verdict, good_share, outcomes) of every row of ``pages``.

    The longest rule that fits decides. Without one, a page is blocked when its host is known to be
    bad: when even the posterior mean plus ``deviations`` standard deviations (a one-sided 95 %
    bound) stays below ``least_good``. A NULL address, or one without ``://``, has an empty host
    and path. Repeated rows each give a row; other columns are not read.
    """
    parts = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.col(good_col).cast("int").alias("good")
    )
    judged = join_groups(parts, reputations(parts, long_suffixes).checkpoint(), "host", "pages", F.xxhash64(id_col), "left")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("good_share") + deviations * F.col("deviation") < least_good, "block").otherwise("allow")
    return judged.withColumn("found", found).select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "good_share", "outcomes"
    )
