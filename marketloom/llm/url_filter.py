"""URL verdicts: host and path rules first, else gradient-boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.sizes import BROADCAST_ROWS
from marketloom.llm.skew import join_groups
from marketloom.session import ensure_checkpoint_dir

#: Labelled urls the trees are fitted on at most; a hash of the url chooses them.
TRAINING_URLS = 20_000
TREES, DEPTH = 12, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as its text; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(str(r)), str(r))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.lit(str(rule))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    share = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda d: d == c)) / F.size(letters))
    return F.aggregate(share, F.lit(0.0), lambda a, p: a - p * F.log2(p))


def lexical_features(urls: DataFrame, url_col: str, host_col: str, path_col: str) -> DataFrame:
    """``urls`` with the columns f_*: numbers read off the url's text."""
    url, host, path = F.coalesce(F.col(url_col), F.lit("")), F.col(host_col), F.col(path_col)
    size = F.greatest(F.char_length(url), F.lit(1))
    return urls.withColumns({
        "f_length": F.char_length(url).cast("double"),
        "f_host_length": F.char_length(host).cast("double"),
        "f_labels": F.size(F.split(host, r"\.")).cast("double"),
        "f_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "f_digits": F.regexp_count(url, F.lit("[0-9]")) / size,
        "f_signs": F.regexp_count(url, F.lit("[^0-9A-Za-z]")) / size,
        "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "f_entropy": _entropy(host),
        "f_secure": F.startswith(F.lower(url), F.lit("https:")).cast("double"),
    })


FEATURES = ["f_length", "f_host_length", "f_labels", "f_depth", "f_digits", "f_signs", "f_parameters",
            "f_entropy", "f_secure", "f_suffix", "f_first_folder"]
ASSEMBLER_OPTIONS = {"inputCols": FEATURES, "outputCol": "features"}


@dataclass(frozen=True)
class UrlModel:
    """Trees, or one verdict where the labels leave no choice, and block rates by ending and folder."""

    trees: GBTClassificationModel | None
    prior: float
    rates: dict[str, DataFrame]


def _keys(host: Column, path: Column) -> dict[str, Column]:
    """The host's ending and the path's first folder: what block rates are known for."""
    return {"f_suffix": F.element_at(F.split(host, r"\."), -1), "f_first_folder": F.regexp_extract(path, "^/([^/]*)/", 1)}


def _with_rates(rows: DataFrame, model_rates: dict[str, DataFrame], prior: float, host_col: str,
                path_col: str) -> DataFrame:
    for name, key in _keys(F.col(host_col), F.col(path_col)).items():
        rows, rates = rows.withColumn("rate_key", key), model_rates[name]
        if rates.count() <= BROADCAST_ROWS:
            rows = rows.join(F.broadcast(rates), "rate_key", "left")
        else:
            rows = join_groups(rows, rates, "rate_key", "urls")
        rows = rows.withColumn(name, F.coalesce("rate", F.lit(prior))).drop("rate_key", "rate", "urls")
    return rows


def train_url_model(urls: DataFrame, url_col: str = "url", label_col: str = "blocked",
                    most: int = TRAINING_URLS) -> UrlModel:
    """Block rates over all labelled urls (1: block), and trees fitted on at most ``most`` of them.

    Null urls and labels don't count.  Block rates are smoothed towards the
    overall rate by ten urls' worth.
    """
    ensure_checkpoint_dir(urls.sparkSession)
    url = F.col(url_col)
    rows = urls.where(url.isNotNull() & F.col(label_col).isNotNull()).select(
        url.alias("url"), F.col(label_col).cast("double").alias("label")).groupBy("url").agg(F.max("label").alias("label"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).checkpoint()
    count, blocked = rows.agg(F.count("*"), F.sum("label")).first()
    prior = (blocked or 0) / count if count else 0.0
    rates = {}
    for name, key in _keys(F.col("host"), F.col("path")).items():
        rates[name] = rows.groupBy(key.alias("rate_key")).agg(
            F.count("*").alias("urls"), ((F.sum("label") + 10 * prior) / (F.count("*") + 10)).alias("rate")).checkpoint()
    if prior in (0.0, 1.0):
        return UrlModel(None, prior, rates)
    sample = rows.orderBy(F.xxhash64("url"), "url").limit(most)
    sample = _with_rates(lexical_features(sample, "url", "host", "path").checkpoint(), rates, prior, "host", "path")
    ready = VectorAssembler(**ASSEMBLER_OPTIONS).transform(sample).select("features", "label")
    return UrlModel(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(ready), prior, rates)


def judge_urls(urls: DataFrame, rules: list[Rule], model: UrlModel, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row: id, host, path, rule, verdict and blocked (the trees' probability of block).

    The longest rule that fits decides; else the trees do, from one half on.
    Null urls and those without ``://`` have an empty host and path, which no
    rule fits.
    """
    rows = urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    if model.trees is None:
        rows = rows.withColumn("blocked", F.lit(model.prior))
    else:
        rows = _with_rates(lexical_features(rows, "url", "host", "path"), model.rates, model.prior, "host", "path")
        rows = model.trees.transform(VectorAssembler(**ASSEMBLER_OPTIONS).transform(rows)).withColumn(
            "blocked", F.element_at(vector_to_array("probability"), 2))
    verdict = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    for rule in rules:
        verdict = F.when(F.col("rule") == str(rule), rule.verdict).otherwise(verdict)
    return rows.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "blocked")
