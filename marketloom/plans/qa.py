"""Report trees, question walks and text extraction: each job takes ``(spark, folder)``.

``folder`` holds ``filing_files.parquet`` and ``questions.parquet``.  Trees
are built from the first document of every quarterly report; questions
name the report they ask about in ``filing_path``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import extract as X
from marketloom.operators import trees as TR
from marketloom.operators.filings import scan
from marketloom.session import job_dir, shared_dir
from marketloom.sources.bar_files import current_layout_path, publish_layout
from marketloom.sources.tables import read_table

NODE_COLUMNS = ("path", "node_id", "parent_id", "level", "ordinal", "raw_text", "summary")


def _reports(spark: SparkSession, folder: str, width: int = 8000) -> DataFrame:
    return TR.wrapped_reports(scan(read_table(spark, folder, "filing_files")), width)


def store_trees(spark: SparkSession, reports: DataFrame, out: str,
                previous: str | None = None, summarize: TR.Summarizer | None = None) -> DataFrame:
    """Build (or refresh from ``previous``) the node table and store it under ``out``.

    Trees whose report text is unchanged are copied from ``previous``
    instead of being summarised again.  Returns the stored table.
    """
    prior = spark.read.parquet(previous) if previous else None
    nodes = TR.refresh_trees(reports, prior, summarize)
    nodes.repartition("path").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _trees(spark: SparkSession, folder: str, job: str, width: int = 8000) -> DataFrame:
    return store_trees(spark, _reports(spark, folder, width), os.path.join(job_dir(spark, job), "trees"))


def summary_tree(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The trees of all reports; a report whose text did not change keeps its stored tree.

    ``store`` holds the trees of each run, the shared folder's tree store unless given.
    """
    store = store or os.path.join(shared_dir(spark), "marketloom", "report_trees")
    version = uuid.uuid4().hex
    target = os.path.join(store, f"v={version}")
    nodes = store_trees(spark, _reports(spark, folder), target, current_layout_path(spark, store))
    publish_layout(spark, store, version, target)
    return nodes.select(*NODE_COLUMNS)


def tree_child_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return TR.child_lookup(_reports(spark, folder))


def summarize_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of every leaf and group node of the report trees."""
    nodes = _trees(spark, folder, "summarize_chunks")
    return nodes.filter(F.col("level") > 0).select("path", "node_id", "level", "summary")


def group_summaries(spark: SparkSession, folder: str, width: int = 8000) -> DataFrame:
    """Group nodes of trees above ten chunks, with their member leaves."""
    nodes = _trees(spark, folder, "group_summaries", width)
    members = (nodes.filter(F.col("level") == 2)
               .groupBy("path", F.col("parent_id").alias("node_id"))
               .agg(F.array_sort(F.collect_list(F.struct("ordinal", F.col("node_id").alias("id"))))
                    .alias("_m")))
    groups = nodes.filter(F.col("node_id").startswith("group_"))
    return (groups.join(members, ["path", "node_id"])
            .select("path", "node_id", "ordinal",
                    F.transform("_m", lambda m: m["id"]).alias("members"), "summary"))


def node_metadata_json(spark: SparkSession, folder: str) -> DataFrame:
    reports = _reports(spark, folder)
    nodes = store_trees(spark, reports, os.path.join(job_dir(spark, "node_metadata_json"), "trees"))
    return TR.node_metadata(nodes, reports)


def _walk(spark: SparkSession, folder: str, job: str):
    nodes = _trees(spark, folder, job)
    return TR.walk(spark, read_table(spark, folder, "questions"), nodes)


def tree_navigate(spark: SparkSession, folder: str) -> DataFrame:
    final, _ = _walk(spark, folder, "tree_navigate")
    return final.select(*TR.WALK_COLUMNS)


def navigation_context(spark: SparkSession, folder: str) -> DataFrame:
    _, trace = _walk(spark, folder, "navigation_context")
    shown = trace.select("query_id", "path", "round", "context.*")
    return shown.withColumn("children", F.transform("children", lambda c: c.dropFields("terms")))


def navigation_decision(spark: SparkSession, folder: str) -> DataFrame:
    _, trace = _walk(spark, folder, "navigation_decision")
    return trace.select("query_id", "round", "reply", "decision.*")


def document_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Trees built once, then every question answered from its report's tree."""
    final, _ = _walk(spark, folder, "document_qa")
    return final.select("query_id", F.col("path").alias("filing_path"), "query", "status", "answer",
                        F.array_join("visited", " > ").alias("route"), "steps")


def extract_eps(spark: SparkSession, folder: str) -> DataFrame:
    return X.eps_plain(scan(read_table(spark, folder, "filing_files")))


def extract_eps_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return X.eps_by_class(scan(read_table(spark, folder, "filing_files")))


def extract_preferred(spark: SparkSession, folder: str) -> DataFrame:
    return X.preferred(scan(read_table(spark, folder, "filing_files")))
