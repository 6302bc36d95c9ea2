"""The training-data jobs over a folder of tables, one function each.

``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` are Parquet
tables under the folder.  The folder of tokenizer files is read from the
environment variable TOKENIZER_DIR unless it is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import (decontamination, exact_copies, fill_in_middle, html_text, mixing, near_duplicates,
                            sharding, token_counts, token_files, toxicity, url_filter, vector_index)
from marketloom.session import job_dir

TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
NEIGHBOURS = 20
#: Every twentieth vector is a query.
QUERY_STEP = 20
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer_file(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_count_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word-piece count of every document."""
    return token_counts.count_tokens(read(spark, sf_dir, "documents"), _tokenizer_file(tokenizer_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block or allow every page's url: by rule, else by trees fitted on the urls that a rule decides."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    rule = url_filter.longest_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), URL_RULES)
    blocking = [str(r) for r in URL_RULES if r.verdict == "block"]
    labelled = pages.select("url", rule.isin(blocking).cast("int").alias("blocked"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train_url_model(labelled))


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, then list from the files where each one lies."""
    path = job_dir(spark, "token_files")
    token_files.write_token_files(read(spark, sf_dir, "documents"), path, _tokenizer_file(tokenizer_dir))
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(read(spark, sf_dir, "pages"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    return vector_index.nearest_neighbours(
        read(spark, sf_dir, "embeddings"), lambda i: i % QUERY_STEP == 0, NEIGHBOURS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix to the source weights takes."""
    return mixing.mix_sources(read(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "passes")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read(spark, sf_dir, "documents")).select("doc_id", "class_id")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items that occur in every document."""
    found = decontamination.find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    items = F.array_join(F.sort_array("items"), ",")
    return found.select("doc_id", "n_words", F.size("hits").alias("n_hit"), F.size("items").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    found = sharding.assign_shards(read(spark, sf_dir, "documents"), sharding.even_tree(SHARDS),
                                   grown=sharding.even_tree(SHARDS + 1))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def held_out(doc_id) -> object:
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model of the labels that are not held out."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "sentences")


def exact_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one that stays."""
    return exact_copies.find_copies(read(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def fill_in_middle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and digests of every rotated document, and of the text restored from it."""
    rotated = fill_in_middle.rotate_documents(read(spark, sf_dir, "documents"))
    restored = fill_in_middle.restore_documents(rotated.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                           F.sha2("restored", 256).alias("restored_sha256"))
