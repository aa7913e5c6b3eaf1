"""Which URLs to crawl or keep: rules first, gradient-boosted trees for the rest.

A rule names a host and the start of a path; it fits its host and all
subdomains, and the longest rule that fits decides.  A URL that no rule fits
is judged by trees trained on labelled URLs.  They see lexical features only:
lengths, depth, the share of digits, the entropy of the host's signs, counts
of hyphens and parameters, and how often URLs with the same host ending were
blocked in the training set.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import table
from brewlake.session import materialize

#: (verdict, host, path)
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Words in a host name that mark a URL as unwanted when no labels are given, by
#: category.
UNWANTED_HOST_WORDS = {
    "gambling": ["bet", "bets", "betting", "bingo", "casino", "casinos", "jackpot", "lottery", "poker", "roulette", "slots"],
    "adult": ["adult", "cams", "erotic", "escort", "escorts", "nude", "porn", "sex", "webcam", "xxx"],
    "pharmacy": ["cialis", "pharmacy", "pills", "steroids", "viagra"],
    "advertising": ["ad", "ads", "adserver", "adservice", "banner", "banners", "clicks", "popup", "tracker", "tracking"],
    "fraud": ["crack", "keygen", "malware", "phishing", "spam", "warez"],
}
#: Labelled URLs that training uses at most, chosen by a hash of the URL.
TRAINING_URLS = 20_000
TREES, TREE_DEPTH = 10, 3
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "host_entropy",
            "hyphens", "parameters", "ending_seen", "ending_blocked"]


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? # or the end, with
    A-Z in lower case; empty for NULL or without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's signs, in bits."""
    size = F.length(text)
    share = lambda sign: (size - F.length(F.replace(text, sign, F.lit("")))) / size
    signs = F.array_distinct(F.filter(F.split(text, ""), lambda sign: sign != ""))
    return -F.aggregate(signs, F.lit(0.0), lambda total, sign: total + share(sign) * F.log2(share(sign)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (column url) with its lexical features and ``ending``, the
    last label of the host."""
    url, host, path = F.coalesce("url", F.lit("")), url_host(F.col("url")), url_path(F.col("url"))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"), "host_depth": _count(host, r"\."), "path_depth": _count(path, "/"),
        "digit_share": _count(url, "[0-9]") / size, "host_entropy": _entropy(host), "hyphens": _count(host, "-"),
        "parameters": _count(url, "[?&][^=&#]*="), "ending": F.substring_index(host, ".", -1)})


class UrlModel:
    """Trees and host-ending statistics learnt from labelled URLs."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has url and label (1: block), at most TRAINING_URLS
        rows.  With one kind of label only, or none, the verdict is constant."""
        rows = materialize(lexical_features(labelled))
        counts = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
        self.prior = (counts[1] + 1) / (counts[0] + 2)
        self.endings = materialize(rows.groupBy("ending").agg(
            F.count(F.lit(1)).alias("seen"), F.sum("label").alias("blocked")))
        self.trees = None
        if 0 < counts[1] < counts[0]:
            self.trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=TREE_DEPTH, seed=7).fit(
                self._assembled(rows, 1, F.col("label")).coalesce(1))

    def _assembled(self, rows: DataFrame, own: Column | int = 0, own_label: Column | int = 0) -> DataFrame:
        """Rows with their features.  A training row is left out of its ending's
        statistics, which would give its label away.  The endings have a row per
        training URL at most, so they are small."""
        known = rows.join(F.broadcast(self.endings), "ending", "left").fillna({"seen": 0, "blocked": 0})
        seen = F.col("seen") - own
        known = known.withColumns({"ending_seen": F.log1p(seen),
                                   "ending_blocked": (F.col("blocked") - own_label + self.prior) / (seen + 1)})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def block_score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``block_score``, the estimated chance that a URL
        should be blocked."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.prior))
        scored = self.trees.transform(self._assembled(lexical_features(urls)))
        return scored.withColumn("block_score", vector_to_array("probability")[1]).select(*urls.columns, "block_score")


def labelled_by_host_words(urls: DataFrame) -> DataFrame:
    """(url, label) for training: 1 where a word of the host, between dots
    and hyphens, is an unwanted one.  At most TRAINING_URLS rows, the same
    ones in every run."""
    words = F.split(url_host(F.col("url")), "[.-]")
    unwanted = F.arrays_overlap(words, F.array(*map(F.lit, sum(UNWANTED_HOST_WORDS.values(), []))))
    return (urls.where(url_host(F.col("url")) != "").select("url").orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
            .select("url", unwanted.cast("int").alias("label")))


def judge(urls: DataFrame, model: UrlModel, rules: list[tuple[str, str, str]] = RULES,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, block_score), one row per input row;
    rule is NULL where the trees decide."""
    rows = urls.select(F.col(id_col), F.col(url_col).alias("url"))
    scored = model.block_score(rows)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    by_trees = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return (scored.withColumn("_fit", fitting_rule(host, path, rules))
            .select(id_col, host.alias("host"), path.alias("path"), F.col("_fit.rule").alias("rule"),
                    F.coalesce("_fit.verdict", by_trees).alias("verdict"), "block_score"))


def judged_pages(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Every page's URL, allowed or blocked.  ``labelled`` has url and label
    (1: block) to learn from, of which TRAINING_URLS rows are used at most;
    without it, words in the pages' host names give the labels, and these know
    few kinds of unwanted sites."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        labelled = labelled_by_host_words(pages)
    else:
        labelled = labelled.select("url", "label").orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    return judge(pages, UrlModel(labelled))
