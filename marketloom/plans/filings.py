"""Filing jobs over the project tables: each takes ``(spark, folder)``.

``folder`` holds ``filing_files.parquet`` (archive path and raw bytes) and
``eps_responses.parquet`` (extraction replies).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.operators import companies as C
from marketloom.operators import eps as E
from marketloom.operators import filings as FL
from marketloom.session import job_dir
from marketloom.sources.tables import read_table

SUMMARY_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("succeeded", T.LongType()),
    T.StructField("failed", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("seconds_per_success", T.DoubleType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def summary_row(job: str, succeeded: int, failed: int, started: dt.datetime,
                ended: dt.datetime) -> tuple:
    """A run-summary row; time per success is null when nothing succeeded."""
    elapsed = (ended - started).total_seconds()
    per = elapsed / succeeded if succeeded else None
    return (job, succeeded, failed, started, ended, per)


def run_text_job(spark: SparkSession, files: DataFrame, out: str) -> tuple:
    """Submissions to one text per report, with a status per report.

    Writes ``out/status`` (every report and its status) and ``out/text``
    (reports that succeeded, partitioned by symbol, replaced on rerun).  The
    success and failure counts are observed while writing, so the summary
    costs no second pass.  Returns the run-summary row.
    """
    started = _now()
    obs = Observation("filing_text")
    status = FL.text_status(files).observe(
        obs, F.count_if(F.col("status") == "done").alias("ok"),
        F.count_if(F.col("status") != "done").alias("failed"))
    (status.select("path", "symbol", "filing_id", "status", "text")
     .write.mode("overwrite").parquet(os.path.join(out, "status")))
    stored = spark.read.parquet(os.path.join(out, "status"))
    (stored.filter("status = 'done'").select("symbol", "filing_id", "path", "text")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(os.path.join(out, "text")))
    got = obs.get
    return summary_row("filing_text", got["ok"], got["failed"], started, _now())


def run_facts_job(spark: SparkSession, replies: DataFrame, out: str) -> tuple:
    """Extraction replies to fact rows, rejected replies to a quarantine.

    Facts are recomputed from all replies and the CSV output is replaced, so
    a rerun or a late reply replaces a filing's rows and never duplicates
    them.  Returns the run-summary row.
    """
    started = _now()
    obs = Observation("filing_facts")
    checked = E.validate(replies).observe(
        obs, F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") != "ok").alias("failed"))
    checked.select("response_id", "filing_path", "received_at", "payload", "status",
                   "missing_fields", "shape", "m").write.mode("overwrite").parquet(os.path.join(out, "checked"))
    kept = spark.read.parquet(os.path.join(out, "checked"))
    (kept.filter("status <> 'ok'").drop("shape", "m").withColumnRenamed("status", "reason")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    got = obs.get
    facts = E.facts(E.latest_valid(kept))
    facts.write.mode("overwrite").parquet(os.path.join(out, "facts"))
    # Every task writes its own part file with a header; a reader of the
    # folder sees one table, and no single task holds every filing's facts.
    (spark.read.schema(facts.schema).parquet(os.path.join(out, "facts")).write.mode("overwrite")
     .option("header", True).csv(os.path.join(out, "facts_csv")))
    return summary_row("filing_facts", got["ok"], got["failed"], started, _now())


def filing_scan(spark: SparkSession, folder: str) -> DataFrame:
    return FL.scan(read_table(spark, folder, "filing_files")).drop("content")


def first_document(spark: SparkSession, folder: str) -> DataFrame:
    return (FL.with_document(read_table(spark, folder, "filing_files"))
            .select("path", "symbol", "filing_id", "document"))


def filing_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The text job; returns the stored status table (text for done rows)."""
    out = job_dir(spark, "filing_text_extract")
    summary = run_text_job(spark, read_table(spark, folder, "filing_files"), out)
    spark.createDataFrame([summary], SUMMARY_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(out, "summary"))
    return spark.read.parquet(os.path.join(out, "status"))


def filing_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text and facts jobs and report each run's counts and timing."""
    out = job_dir(spark, "filing_run_summary")
    rows = [run_text_job(spark, read_table(spark, folder, "filing_files"),
                         os.path.join(out, "text")),
            run_facts_job(spark, read_table(spark, folder, "eps_responses"),
                          os.path.join(out, "facts"))]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def filing_sections(spark: SparkSession, folder: str) -> DataFrame:
    return FL.sections(read_table(spark, folder, "filing_files"))


def filing_signals(spark: SparkSession, folder: str) -> DataFrame:
    return FL.signals(read_table(spark, folder, "filing_files"))


def filing_elements(spark: SparkSession, folder: str) -> DataFrame:
    return FL.elements(read_table(spark, folder, "filing_files"))


def discussion_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """The sentences that best sum up management's discussion in each quarterly report."""
    return FL.discussion_highlights(read_table(spark, folder, "filing_files"))


def filing_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How revenue, net income and risk factors of each report changed within a year."""
    return C.year_changes(read_table(spark, folder, "filing_files"))


def security_master_update(spark: SparkSession, folder: str) -> DataFrame:
    """The security master completed with the names that filings state, stored by symbol and read back."""
    out = job_dir(spark, "security_master_update")
    master = C.completed_master(read_table(spark, folder, "tickers"), read_table(spark, folder, "filing_files"))
    master.repartitionByRange("symbol").sortWithinPartitions("symbol").write.parquet(out)
    return spark.read.parquet(out).select("symbol", "name", "filing_name", "status")


def chunk_wrap(spark: SparkSession, folder: str) -> DataFrame:
    return FL.chunk_wrap(read_table(spark, folder, "filing_files"))


# Reference SQL (DuckDB dialect).  FIRST_DOCUMENT_CTE defines `docs`: every
# quarterly-report submission with `valid_utf8` and `document`.
FIRST_DOCUMENT_CTE = r"""
WITH scanned AS (
  SELECT path, split_part(path, '/', 1) AS symbol, split_part(path, '/', 3) AS filing_id,
         try(decode(content)) AS text
  FROM filing_files
  WHERE len(string_split(path, '/')) = 4 AND split_part(path, '/', 2) = '10-Q'
    AND split_part(path, '/', 4) = 'full-submission.txt'
), docs AS (
  SELECT path, symbol, filing_id, text IS NOT NULL AS valid_utf8,
         nullif(regexp_replace(regexp_extract(text, '(?is)<document>(.*?)</document>', 1),
                '^[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]+$',
                '', 'g'), '') AS document
  FROM scanned
), lines AS (
  SELECT path, list_filter(list_transform(
           regexp_split_to_array(
             regexp_replace(regexp_replace(regexp_replace(
               regexp_replace(document,
                 '(?is)<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)|<!--.*?(?:-->|$)', ' ', 'g'),
               '(?i)</?(?:p|div|h1|h2|h3|h4|h5|h6|li|tr|br|article|main|section|table|thead|tbody|ul|ol|title|type|sequence|filename|description|text)\b[^>]*>', chr(10), 'g'),
               '(?i)(?:[ \t]*</?(?:td|th)\b[^>]*>[ \t]*)+', ' ', 'g'),
             '<[^>]*>', '', 'g'),
           '\r?\n|\r'),
         lambda l: trim(l)), lambda l: l <> '') AS ls
  FROM docs WHERE document IS NOT NULL
)
"""

FILING_SCAN_SQL = FIRST_DOCUMENT_CTE + "SELECT path, symbol, filing_id, valid_utf8 FROM docs"

FIRST_DOCUMENT_SQL = FIRST_DOCUMENT_CTE + "SELECT path, symbol, filing_id, document FROM docs"

FILING_SECTIONS_SQL = FIRST_DOCUMENT_CTE + r"""
SELECT path, CAST(ordinal AS INTEGER) AS ordinal, item,
       CASE item WHEN '1' THEN 'FINANCIAL_STATEMENTS' WHEN '1A' THEN 'RISK_FACTORS'
                 WHEN '2' THEN 'MANAGEMENT_DISCUSSION' WHEN '3' THEN 'MARKET_RISK'
                 WHEN '4' THEN 'CONTROLS_PROCEDURES' ELSE 'OTHER' END AS section
FROM (SELECT path, generate_subscripts(hs, 1) AS ordinal,
             upper(regexp_extract(unnest(hs), '(?i)^item\s+(\d+[a-z]?)\.', 1)) AS item
      FROM (SELECT path, list_filter(ls, lambda l: regexp_matches(l, '(?i)^item\s+(\d+[a-z]?)\.')) AS hs
            FROM lines))"""

FILING_SIGNALS_SQL = FIRST_DOCUMENT_CTE + r"""
SELECT path,
  CAST(coalesce(
    nullif(replace(regexp_extract(t, '(?i)total revenue was\s*\$\s*(-?[0-9][0-9,]*)', 1), ',', ''), ''),
    nullif('-' || replace(regexp_extract(t, '(?i)total revenue was\s*\$\s*\(([0-9][0-9,]*)\)', 1), ',', ''), '-'))
    AS BIGINT) AS revenue,
  CAST(coalesce(
    nullif(replace(regexp_extract(t, '(?i)net income was\s*\$\s*(-?[0-9][0-9,]*)', 1), ',', ''), ''),
    nullif('-' || replace(regexp_extract(t, '(?i)net income was\s*\$\s*\(([0-9][0-9,]*)\)', 1), ',', ''), '-'))
    AS BIGINT) AS net_income,
  CAST(len(regexp_extract_all(t, '(?i)\brisk\b')) AS BIGINT) AS risk_mentions,
  CAST(len(regexp_extract_all(t, '(?i)we expect')) AS BIGINT) AS forward_mentions
FROM (SELECT path, array_to_string(ls, chr(10)) AS t FROM lines)"""


_NAME_WS = r"""'^[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]+$', '', 'g'"""

COMPLETED_MASTER_SQL = r"""
WITH heads AS (
  SELECT path, split_part(path, '/', 1) AS symbol, regexp_replace(try(decode(content)), '(?is)<document>.*', '') AS header
  FROM filing_files WHERE len(string_split(path, '/')) = 4 AND split_part(path, '/', 4) = 'full-submission.txt'
), named AS (
  SELECT symbol, path, regexp_replace(regexp_extract(header, '(?m)^COMPANY CONFORMED NAME:([^\r\n]*)', 1), """ + _NAME_WS + r""") AS filing_name,
         try_strptime(trim(regexp_extract(header, '(?m)^CONFORMED PERIOD OF REPORT:([^\r\n]*)', 1), E' \t'), '%Y%m%d') AS period
  FROM heads WHERE header IS NOT NULL
), latest AS (
  SELECT symbol, filing_name FROM named WHERE filing_name <> ''
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY period DESC NULLS LAST, path DESC) = 1
), both_names AS (
  SELECT coalesce(t.symbol, l.symbol) AS symbol, nullif(regexp_replace(t.name, """ + _NAME_WS + r"""), '') AS own, filing_name,
         t.symbol IS NULL AS added
  FROM tickers t FULL JOIN latest l ON t.symbol = l.symbol
)
SELECT symbol, coalesce(own, filing_name) AS name, filing_name,
       CASE WHEN added THEN 'added' WHEN own IS NULL AND filing_name IS NOT NULL THEN 'named'
            WHEN lower(regexp_replace(own, '\s+', '', 'g')) <> lower(regexp_replace(filing_name, '\s+', '', 'g')) THEN 'differs'
            ELSE 'kept' END AS status
FROM both_names"""
