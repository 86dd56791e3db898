"""URL verdicts from a rule list and from token combinations mined from listed URLs.

Rules name a host and the start of a path.  URLs that a rule covers are also examples: frequent
combinations of their tokens that nearly always go with one verdict become association rules,
which judge the URLs that no listed rule covers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.common import broadcast_if_small, small_table
from fathom.session import materialize
from fathom.sources.tables import read_table

# host, start of the path, verdict
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
_VERDICT = "verdict="


def url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with columns host and path; both are empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()),
                             "path": F.regexp_extract(url, pattern, 2)})


def listed_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(row, rule, verdict) of the longest of ``rules`` (host, path, verdict) that fits each URL.

    ``urls`` has row, host and path.  A rule fits its host and all subdomains if the path starts
    with the rule's; of equal length the first in the alphabet wins.  URLs without one are left out.
    """
    # every name that the host lies under: a.b.c, b.c and c
    names = F.split("host", r"\.")
    domains = urls.select("row", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))).alias("domain"))
    listed = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    fits = domains.join(broadcast_if_small(listed), "domain").filter(F.startswith("path", "start"))
    rule = F.concat("domain", "start")
    return (fits.groupBy("row").agg(F.min(F.struct((-F.char_length(rule)).alias("length"), rule.alias("rule"), "verdict"))
                                    .alias("best")).select("row", "best.rule", "best.verdict"))


def url_tokens(host, path):
    """Distinct tokens of a URL: parts of its host and the words of its path, without numbers."""
    parts = lambda c, mark: F.transform(F.split(c, r"[.\-/_]"), lambda t: F.concat(F.lit(mark), t))
    tokens = F.concat(parts(host, "host:"), parts(path, "path:"))
    return F.array_distinct(F.filter(tokens, lambda t: t.rlike(r":.*\D") & ~t.rlike(r":$") & ~t.rlike(r":\d")))


def _items(urls: DataFrame, merged: DataFrame) -> DataFrame:
    """(row, items): the frequent tokens of each URL, those that always occur together as one item."""
    return (urls.select("row", F.explode("tokens").alias("token")).join(broadcast_if_small(merged), "token")
            .groupBy("row").agg(F.collect_set("item").alias("items")))


def mine_rules(examples: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Rules (combination, verdict, confidence, support, rarest) of ``examples`` (row, tokens, verdict), and their items.

    The second table (token, item, ...) names the item of each frequent token.  Tokens that occur in
    the same examples share one, so a long path that many pages have is one item and not every subset
    of its words.  An item that only ever goes with one verdict is a rule by itself; combinations with
    it could not do better, so only the other items are combined.
    """
    tokens = examples.select("row", "verdict", F.explode("tokens").alias("token"))
    total = examples.count()
    merged = materialize(
        tokens.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("rows"),
                                    F.min("verdict").alias("only"), (F.min("verdict") == F.max("verdict")).alias("sure"))
        .filter(F.col("n") >= min_support * total)
        .withColumn("item", F.min("token").over(Window.partitionBy("n", "rows"))), "url-items")
    baskets = (examples.select("row", "verdict").join(_items(examples, merged.filter("not sure")), "row", "left")
               .select(F.array_append(F.coalesce("items", F.array().cast("array<string>")),
                                      F.concat(F.lit(_VERDICT), "verdict")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    combined = (model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit(_VERDICT)))
                .select(F.array_sort("antecedent").alias("combination"),
                        F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"), "confidence", "support"))
    counts = merged.filter("token = item").select("item", "n")
    rarest = (combined.select("combination", "verdict", F.explode("combination").alias("item")).join(counts, "item")
              .groupBy("combination", "verdict").agg(F.min(F.struct("n", "item"))["item"].alias("rarest")))
    alone = merged.filter("sure and token = item").select(
        F.array("item").alias("combination"), F.col("only").alias("verdict"), F.lit(1.0).alias("confidence"),
        (F.col("n") / total).alias("support"), F.col("item").alias("rarest"))
    return materialize(combined.join(rarest, ["combination", "verdict"]).unionByName(alone), "url-rules"), merged


def mined_verdicts(urls: DataFrame, rules: DataFrame, merged: DataFrame) -> DataFrame:
    """(row, reason, mined): the best of the mined rules that fit each of ``urls`` (row, tokens).

    Rules are indexed by their rarest item alone; the others are checked on a match.  The highest
    confidence wins, then the highest support, the first verdict and the shortest rule.
    """
    items = _items(urls, merged)
    fits = (items.select("row", "items", F.explode("items").alias("rarest")).join(broadcast_if_small(rules), "rarest")
            .filter(F.size(F.array_except("combination", "items")) == 0))
    return fits.groupBy("row").agg(F.min(F.struct(
        (-F.col("confidence")).alias("c"), (-F.col("support")).alias("s"), F.col("verdict").alias("mined"),
        F.size("combination").alias("length"), F.array_join("combination", " ").alias("reason"))).alias("best")
    ).select("row", "best.reason", "best.mined")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict and reason.

    ``rule`` is the longest fitting rule of ``rules`` and gives the verdict.  Other URLs get the
    verdict of the best mined rule, named in ``reason`` (one token stands for all that always
    occur with it), or ``allow`` if none fits.  Without any covered URL, all others are allowed.
    An empty table gives an empty result.  Other columns are ignored, whatever their names.
    """
    urls = materialize(
        url_parts(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("page_id"),
                               F.col(url_col).alias("url"))).drop("url")
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "url-parts")
    listed = materialize(listed_verdicts(urls, rules), "listed-urls")
    examples = urls.join(listed, "row").select("row", "tokens", "verdict")
    open_urls = urls.join(listed, "row", "left_anti")
    result = urls.join(listed, "row", "left")
    if listed.limit(1).count():
        best = mined_verdicts(open_urls, *mine_rules(examples, min_support, min_confidence))
        result = result.join(best, "row", "left")
    else:
        result = result.withColumns({"reason": F.lit(None).cast("string"), "mined": F.lit(None).cast("string")})
    return result.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"), "reason")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its verdict."""
    rules = small_table(spark, RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
