"""Per-share figures read from the text of quarterly reports.

This is the built-in extractor.  It reads per-share rows of two kinds: labelled
ones (``eps basic``, ``eps diluted9 classA`` ...) and those of an income
statement, such as ``Basic earnings per share $ 1.40 $ 1.27`` or ``Diluted``
under an ``Earnings per share:`` heading.  The columns of a statement row are
shared out evenly over the periods of the last ``... months ended`` heading, and
the first column of a period is the current one.  It also reads the quarter end
and, for preferred-stock issuers, the dividend rate, liquidation preference and
depositary ratio.  Layouts it does not recognise give nulls, never a guess.  A model-based extractor can
replace it by producing the same JSON replies the reply jobs validate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators import eps as E
from marketloom.operators.filings import element_lines, with_document

EPS_ROW = r"(?i)^eps (basic|diluted)(9)?((?: class[a-z]+(?: [a-z]+)?)?)\s+(\(?[+-]?[0-9][0-9.,]*\)?)$"
PERIOD = r"(?i)(?:three months|thirteen weeks|quarterly period|quarter) ended:?\s+([a-z]+ \d{1,2}, \d{4})"
# Lines of an income statement: period headings, per-share and share-count labels, measures.
HORIZON = r"(?i)\b(three|six|nine|twelve) months ended|\b(thirteen|twenty-six|thirty-nine) weeks ended"
HORIZON_MONTHS = {"three": 3, "thirteen": 3, "six": 6, "twenty-six": 6, "nine": 9, "thirty-nine": 9, "twelve": 12}
PER_SHARE = r"(?i)\bper (?:common |ordinary )?share\b|\beps\b"
SHARE_COUNT = r"(?i)\bshares (?:used|outstanding)|weighted[- ]average|number of (?:common )?shares"
MEASURE = r"(?i)\b(basic|diluted)\b"
SHARE_CLASS = r"(?i)\bclass ([a-z])\b"
MEASURE_WORD = r"(?i)\b(basic|diluted)"
AMOUNT = r"\([0-9]*\.[0-9]+\)|[+-]?[0-9]*\.[0-9]+|[—–-]"
AMOUNTS = rf"((?:\s+(?:{AMOUNT}))+)$"
PREFERRED_RATE = r"(?i)([0-9]+(?:\.[0-9]+)?%)[^.%\n]{0,80}\bpreferred (?:stock|shares)"
PREFERRED_PAR = r"(?i)liquidation preference (?:of )?\$\s*([0-9][0-9,]*(?:\.[0-9]+)?) per share"
PREFERRED_RATIO = r"(?i)depositary shares?,? (?:each )?representing an? ([0-9]+/[0-9][0-9,]*)"
RATE_ROW = r"(?i)preferred dividend rate\s+(\S+)$"
PAR_ROW = r"(?i)liquidation preference per share\s+\$?\s*([0-9][0-9,.]*)$"
RATIO_ROW = r"(?i)depositary shares per preferred share\s+(\S+)$"


def report_lines(files: DataFrame) -> DataFrame:
    """Reports with a readable first document, as ``path, symbol, lines, period``."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    lines = element_lines("document")
    period = F.try_to_date(F.regexp_extract(F.array_join(lines, "\n"), PERIOD, 1), "MMMM d, yyyy")
    return docs.select("path", "symbol", lines.alias("lines"), period.alias("filing_period"))


def _periods(line: Column) -> Column:
    """Months of each period that a heading names, in order; null if it names none."""
    months = F.create_map(*[F.lit(x) for kv in HORIZON_MONTHS.items() for x in kv])
    names = F.regexp_extract_all(F.lower(line), F.lit(r"\b([a-z-]+) (?:months|weeks) ended"), F.lit(1))
    known = F.filter(F.transform(names, lambda n: months[n]), lambda m: m.isNotNull())
    return F.when(line.rlike(HORIZON), known)


def eps_rows(files: DataFrame) -> DataFrame:
    """Per-share figures in long form: one row per line, horizon and measure.

    ``position`` numbers the lines of a report that matter here.
    """
    kept = F.filter("lines", lambda s: s.rlike(EPS_ROW) | s.rlike(HORIZON) | s.rlike(PER_SHARE)
                    | s.rlike(SHARE_COUNT) | s.rlike(MEASURE))
    lines = report_lines(files).select("path", "symbol", "filing_period",
                                       F.posexplode(kept).alias("position", "line"))
    cls = F.trim(F.regexp_extract("line", EPS_ROW, 3))
    labelled = F.struct(
        F.when(cls != "", F.regexp_replace(cls, r"\s+", "_")).alias("share_class"),
        F.when(F.regexp_extract("line", EPS_ROW, 2) == "9", 9).otherwise(3).alias("months"),
        F.regexp_extract("line", EPS_ROW, 4).alias("raw"))

    # "$ (0.42 )" and "$(0.42)" become "(0.42)".
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("line", r"\$", " "), r"\(\s+", "("), r"\s+\)", ")")
    amounts = F.regexp_extract_all(F.regexp_extract(plain, AMOUNTS, 1), F.lit(f"({AMOUNT})"), F.lit(1))
    before = Window.partitionBy("path").orderBy("position")
    heading = F.when((F.size("amounts") == 0) & (F.col("line").rlike(PER_SHARE) | F.col("line").rlike(SHARE_COUNT)),
                     F.col("line"))
    seen = (lines.withColumn("amounts", amounts)
            .withColumn("periods", F.coalesce(F.last(_periods(F.col("line")), True).over(before), F.array(F.lit(3))))
            .withColumn("heading", F.coalesce(F.last(heading, True).over(before), F.lit(""))))
    label = F.when(F.col("line").rlike(PER_SHARE), F.col("line")).otherwise(F.concat_ws(" ", "heading", "line"))
    classes = F.array_distinct(F.regexp_extract_all(F.upper(label), F.lit(SHARE_CLASS), F.lit(1)))
    share_class = F.when(F.size(classes) == 1, F.concat(F.lit("class"), classes[0]))
    width = (F.size("amounts") / F.size("periods")).cast("int")
    statement = F.when(
        label.rlike(PER_SHARE) & ~label.rlike(SHARE_COUNT) & (F.size("amounts") % F.size("periods") == 0)
        & (F.size("amounts") > 0),
        F.transform("periods", lambda m, i: F.struct(
            share_class.alias("share_class"), m.alias("months"), F.get("amounts", i * width).alias("raw"))))
    found = F.when(F.col("line").rlike(EPS_ROW), F.array(labelled)).when(F.col("line").rlike(MEASURE), statement)
    return seen.select(
        "path", "symbol", "filing_period", "position",
        F.lower(F.regexp_extract("line", MEASURE_WORD, 1)).alias("measure"), F.inline(found))


def _wide(rows: DataFrame) -> DataFrame:
    def pick(measure: str, months: int):
        here = (F.col("measure") == measure) & (F.col("months") == months)
        return E.eps_amount(F.min_by("raw", F.when(here, F.col("position"))))  # the first statement counts

    return rows.groupBy("path", "symbol", "filing_period", "share_class").agg(
        pick("basic", 3).alias("eps_basic"), pick("diluted", 3).alias("eps_diluted"),
        pick("basic", 9).alias("eps_basic9"), pick("diluted", 9).alias("eps_diluted9"))


def eps_plain(files: DataFrame) -> DataFrame:
    """Single-class reports: quarter end and three- and nine-month EPS."""
    rows = eps_rows(files)
    multi = rows.filter(F.col("share_class").isNotNull()).select("path").distinct()
    return _wide(rows.join(multi, "path", "left_anti")).drop("share_class")


def eps_by_class(files: DataFrame) -> DataFrame:
    """Multi-class reports: one row per share class (``classA``, ``classA_GOOGL`` ...)."""
    return _wide(eps_rows(files).filter(F.col("share_class").isNotNull()))


def preferred(files: DataFrame) -> DataFrame:
    """Preferred-stock reports: EPS with rate, par value, ratio and dividend per share."""
    docs = report_lines(files)

    def first(row: str, wording: str) -> Column:
        labelled = F.regexp_extract(F.coalesce(F.try_element_at(
            F.filter("lines", lambda s: s.rlike(row)), F.lit(1)), F.lit("")), row, 1)
        written = F.regexp_extract(F.array_join("lines", "\n"), wording, 1)
        return F.when(labelled != "", labelled).otherwise(F.regexp_replace(written, ",", ""))

    terms = docs.select("path", first(RATE_ROW, PREFERRED_RATE).alias("rate_text"),
                        first(PAR_ROW, PREFERRED_PAR).alias("par_text"),
                        first(RATIO_ROW, PREFERRED_RATIO).alias("ratio_text")
                        ).filter(F.col("rate_text") != "")
    out = (_wide(eps_rows(files).filter(F.col("share_class").isNull())).drop("share_class")
           .join(terms, "path"))
    rate = E.dividend_rate(F.col("rate_text"))
    par = F.regexp_replace("par_text", ",", "").try_cast("double")
    ratio = E.depositary_ratio(F.col("ratio_text"))
    return (out.withColumns({"dividend_rate": rate, "par_value": par, "depositary_ratio": ratio})
            .withColumn("dps", E.dividend_per_share(F.col("par_value"), F.col("dividend_rate"),
                                                    F.col("depositary_ratio")))
            .drop("rate_text", "par_text", "ratio_text"))
