"""URL filter: a short list of host and path rules, then rules mined from labelled URLs.

A URL is a set of tokens: the labels of its host, its folders, its query keys, its file ending. Frequent
pattern growth finds combinations of tokens that labelled URLs share with the label `blocked`. Of these,
combinations with too little support or confidence go, and so do longer ones that are no surer than a
shorter one they hold. URLs find the rest through an inverted index from token to rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.storage import saved

BLOCKED = "label=blocked"
RULES = "id long, tokens array<string>, confidence double, support double"


@dataclass(frozen=True)
class ListedRule:
    """For a host with all its subdomains, and the paths that begin with `path`."""

    host: str
    path: str
    verdict: str


LISTED = (
    ListedRule("com", "/", "allow"),
    ListedRule("example.com", "/en/", "block"),
    ListedRule("www.example.com", "/en/", "allow"),
    ListedRule("net", "/es/", "block"),
    ListedRule("net", "/fr/", "block"),
)


@dataclass(frozen=True)
class Settings:
    """Shares of the labelled URLs; a rule also needs `least_urls` of them, so that chance can't make it."""

    support: float = 0.002
    confidence: float = 0.6
    least_urls: int = 20


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def tokens_of(url: Column) -> Column:
    """The tokens of a URL, each once. Numbers stand for single pages and are left out."""
    host, path = F.split(host_of(url), r"\."), F.split(path_of(url), "/")
    query = F.regexp_extract_all(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), F.lit(r"([^&=]+)(=[^&]*)?"), 1)
    ending = F.regexp_extract(path_of(url), r"\.([A-Za-z]{1,8})$", 1)

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: (x != "") & ~x.rlike(r"^\d+(\.\w+)?$")), lambda x: F.concat(F.lit(f"{kind}="), x))

    return F.array_distinct(F.concat(named("host", host), named("folder", path), named("query", query), named("ending", F.array(ending))))


def mine(urls: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rules from a frame of url and blocked: rule number, tokens, confidence and support, none held by a shorter one.

    Each has at least `support` of the URLs, which bounds their number whatever the size of the input.
    """
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = urls.select(F.concat(tokens_of(F.col("url")), label).alias("items")).transform(saved)
    share = max(settings.support, settings.least_urls / max(1, baskets.count()))
    if share > 1:
        return urls.sparkSession.createDataFrame([], RULES)
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=settings.confidence).fit(baskets)
    found = model.associationRules.filter(F.array_contains("consequent", BLOCKED)).select("antecedent", "confidence", "support").collect()
    surest: list[tuple[frozenset[str], float, float]] = []
    for tokens, confidence, support in sorted(found, key=lambda x: (len(x[0]), sorted(x[0]))):
        if not any(part <= set(tokens) and surer >= confidence for part, surer, _ in surest):
            surest.append((frozenset(tokens), confidence, support))
    return urls.sparkSession.createDataFrame([(i, sorted(t), c, s) for i, (t, c, s) in enumerate(surest)], RULES)


def matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id of the pages whose URL holds all tokens of some rule, each once."""
    index = rules.select("id", F.size("tokens").alias("needs"), F.explode("tokens").alias("token"))
    tokens = pages.select("page_id", F.explode(tokens_of(F.col("url"))).alias("token")).distinct()
    hits = tokens.join(index, "token").groupBy("page_id", "id", "needs").agg(F.count("*").alias("n"))
    return hits.filter("n = needs").select("page_id").distinct()


def judge(pages: DataFrame, rules: DataFrame, listed: tuple[ListedRule, ...] = LISTED) -> DataFrame:
    """One row for each page: host, path, the listed rule that decides, and the verdict.

    The longest listed rule that fits wins; without one, a mined rule blocks. A URL that is null or has no
    :// has neither host nor path and is allowed. Pages without a page_id are judged by listed rules alone.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    order = sorted(listed, key=lambda x: len(x.host + x.path), reverse=True)

    def decided(value: str) -> Column:
        return F.coalesce(*(F.when(fits(x), F.lit(x.host + x.path if value == "rule" else x.verdict)) for x in order), F.lit(None).cast("string"))

    def fits(rule: ListedRule) -> Column:
        return ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)

    hit = matches(pages, rules).select(F.col("page_id").alias("hit"))
    joined = rows.join(hit, F.col("page_id") == F.col("hit"), "left")
    mined = F.when(F.col("hit").isNotNull(), "block").otherwise("allow")
    return joined.select("page_id", "host", "path", decided("rule").alias("rule"), F.coalesce(decided("verdict"), mined).alias("verdict"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page. A page shows the document whose number its path ends in, and takes its label."""
    pages, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("pages", "labels"))
    shown = F.regexp_extract(path_of(F.col("url")), r"/(\d+)(\.\w+)?/?$", 1).try_cast("long").alias("doc_id")
    poor = labels.filter("quality is not null").groupBy("doc_id").agg((F.max("quality") == 0).alias("blocked"))
    return judge(pages, mine(pages.select("url", shown).join(poor, "doc_id").select("url", "blocked")))
