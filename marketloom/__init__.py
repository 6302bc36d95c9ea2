"""marketloom: Spark jobs for a small market-data shop.

The package cleans and rolls up minute price bars, loads a tagged-line quote
feed, turns fetched news pages into chunked and embedded articles, extracts
text and per-share figures from quarterly filings, and answers questions over
filings by walking summary trees.  Every job is a DataFrame or Structured
Streaming plan; Python runs on executors only where a step is sequential
within one document (recursive chunking) or where a plug-in model is called.

Layout:

* ``sources``   -- readers and writers for raw files and stored tables
* ``functions`` -- ``Column -> Column`` expressions (cents, dates, HTML, JSON)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- whole jobs that read the project tables from a folder
* ``streaming`` -- incremental versions of the bar, quote, reply and news jobs
"""

__version__ = "0.1.0"
