"""Exchange holiday file: ``Y<anything>=<year>,<MMDD>,<MMDD>,...`` lines to dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def parse_holiday_lines(lines: DataFrame) -> DataFrame:
    """One date per listed closed day; repeats and weekend days are kept.

    Lines are trimmed (carriage returns included); lines that are empty, do not
    start with ``Y`` or have no ``=`` are skipped. After the first ``=`` the
    comma-separated items are trimmed and empty ones dropped; the first is the
    year and every later 4-character item is an MMDD. Impossible dates such as
    0231 are dropped rather than rolled over.
    """
    line = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    usable = lines.select(line.alias("line")).where(F.col("line").startswith("Y") & F.col("line").contains("="))
    after_first_eq = F.expr("substr(line, instr(line, '=') + 1)")
    items = F.filter(
        F.transform(F.split(after_first_eq, ","), lambda x: F.regexp_replace(x, _EDGE_SPACE, "")),
        lambda x: x != "",
    )
    parsed = usable.select(items.alias("items")).where(F.size("items") >= 1).select(
        F.col("items")[0].alias("year"),
        F.explode(F.slice("items", 2, F.size("items"))).alias("mmdd"),
    )
    date = F.try_to_date(
        F.concat(F.col("year"), F.lit("-"), F.substring("mmdd", 1, 2), F.lit("-"), F.substring("mmdd", 3, 2)),
        "yyyy-MM-dd",
    )
    return (
        parsed.where((F.length("mmdd") == 4) & F.col("year").rlike("^[0-9]{4}$") & F.col("mmdd").rlike("^[0-9]{4}$"))
        .select(date.alias("date"))
        .where(F.col("date").isNotNull())
    )


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Holidays from a landed text file (one line per row)."""
    text = spark.read.text(path).select(F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return parse_holiday_lines(text)


# The parse above in SQL for DuckDB, to test it with an independent engine.
HOLIDAYS_SQL = """
WITH l AS (
    SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS line FROM holiday_lines
), u AS (
    SELECT list_filter(list_transform(string_split(substr(line, instr(line, '=') + 1), ','),
                                      lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS items
    FROM l WHERE starts_with(line, 'Y') AND contains(line, '=')
), i AS (
    SELECT items[1] AS year, unnest(items[2:]) AS mmdd FROM u WHERE len(items) >= 1
)
SELECT try_strptime(year || '-' || mmdd[1:2] || '-' || mmdd[3:4], '%Y-%m-%d')::DATE AS date
FROM i
WHERE length(mmdd) = 4 AND regexp_full_match(mmdd, '[0-9]{4}') AND regexp_full_match(year, '[0-9]{4}')
  AND try_strptime(year || '-' || mmdd[1:2] || '-' || mmdd[3:4], '%Y-%m-%d') IS NOT NULL"""
