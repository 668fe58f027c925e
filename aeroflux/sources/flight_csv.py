"""Flight CSV parsing: lines of text to the 27 named flight fields.

The parser is a pure column expression, so it runs inside whole-stage codegen
on every executor: one regular expression splits a line into its fields
(a field is either a double-quoted string, which may hold commas and doubled
quotes, or a run of non-comma characters), then quotes are removed. Counting the
fields lets short rows be quarantined instead of failing later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflux.schemas import FLIGHT_FIELDS, MIN_FLIGHT_FIELDS
from aeroflux.session import bounded_broadcast, folder_of, materialize, store

# One CSV field after a comma; a line gets one in front of its first field. A field is
# quoted only if it ends with the closing quote. The possessive repeats keep long
# quoted fields from filling the matcher's stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_RE = rf',({_QUOTED}(?=,|\z)|[^,]*)'
HEADER_TEXT = "FL_DATE"


def split_csv_line(line: Column) -> Column:
    """Array of the unquoted fields of one CSV line (an empty line has one field)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.rlike(rf'\A{_QUOTED}\z')
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add LINE without a trailing carriage return, FIELDS, N_FIELDS and IS_HEADER."""
    line = F.regexp_replace(F.col("LINE"), r"\r\z", "")
    out = lines.withColumn("LINE", line).withColumn("FIELDS", split_csv_line(F.col("LINE")))
    return out.withColumns({
        "N_FIELDS": F.size("FIELDS"),
        "IS_HEADER": F.exists("FIELDS", lambda f: f == HEADER_TEXT),
    })


def _rows_where(parsed: DataFrame, keep: Column, *cols: Column) -> DataFrame:
    # Selecting through a generator instead of a filter keeps the optimizer
    # from pushing the condition below the parse, which would run the field
    # regular expression once for the condition and again for the fields.
    row = F.struct(*cols)
    return parsed.select(F.explode(F.when(keep, F.array(row))).alias("_row")).select("_row.*")


def flight_rows(parsed: DataFrame) -> DataFrame:
    """Flight rows of parsed lines (see :func:`scan_flights_csv`)."""
    keep = (F.col("N_FIELDS") >= MIN_FLIGHT_FIELDS) & ~F.col("IS_HEADER")
    fields = [
        F.nullif(F.try_element_at("FIELDS", F.lit(i + 1)), F.lit("")).alias(name)
        for i, name in enumerate(FLIGHT_FIELDS)
    ]
    return _rows_where(parsed, keep, F.col("FILE_NAME"), F.col("LINE_NO"), *fields)


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines with fewer than 22 fields (see :func:`flight_line_rejects`)."""
    return _rows_where(parsed, F.col("N_FIELDS") < MIN_FLIGHT_FIELDS, F.col("FILE_NAME"),
                       F.col("LINE_NO"), F.col("LINE"), F.col("N_FIELDS").cast("int").alias("N_FIELDS"))


def scan_flights_csv(lines: DataFrame) -> DataFrame:
    """Flight rows of CSV lines: FILE_NAME, LINE_NO and the 27 fields.

    Lines with fewer than 22 fields (see :func:`flight_line_rejects`) and header
    lines are not returned. Extra fields are dropped, absent trailing fields and
    empty fields are NULL, all other text is kept exactly.
    """
    return flight_rows(parse_lines(lines))


def flight_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be flight rows (fewer than 22 fields), with their field count."""
    return reject_rows(parse_lines(lines))


def ingest_file_summary(lines: DataFrame) -> DataFrame:
    """Per input file: lines read, rows kept, header lines, rejects, long and short rows.

    One pass with a partial aggregate per file; N_LINES = N_KEPT + N_HEADERS +
    N_REJECTED by construction.
    """
    parsed = parse_lines(lines)
    n = F.col("N_FIELDS")
    wide = n >= MIN_FLIGHT_FIELDS
    kept = wide & ~F.col("IS_HEADER")

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return parsed.groupBy("FILE_NAME").agg(
        F.count(F.lit(1)).alias("N_LINES"),
        count_if(kept).alias("N_KEPT"),
        count_if(wide & F.col("IS_HEADER")).alias("N_HEADERS"),
        count_if(~wide).alias("N_REJECTED"),
        count_if(kept & (n > len(FLIGHT_FIELDS))).alias("N_EXTRA_FIELDS"),
        count_if(kept & (n < len(FLIGHT_FIELDS))).alias("N_SHORT"),
    )


def read_flight_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all flight CSV files below a folder (or of a glob) as FILE_NAME, LINE_NO, LINE.

    Files are read as text, so every field stays text and nothing is inferred; a line
    ends at a line feed and nowhere else. FILE_NAME is the file's path below the
    folder, or below the last folder that the glob names in full.

    LINE_NO is the 1-based line number within the file, found without
    gathering a file in one task: each file split numbers its own lines, the
    splits' line counts (one row per split) give each split's offset within
    its file, and those offsets are joined back. The files are read once and
    stored, as a second scan may be split up differently.
    """
    root = folder_of(spark, path)
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    raw = store(lines.select(
        file.substr(F.lit(len(root.rstrip("/")) + 2), F.length(file)).alias("FILE_NAME"),
        F.col("_metadata.file_block_start").alias("_SPLIT"),
        F.monotonically_increasing_id().alias("_ID"),
        F.col("value").alias("LINE"),
    ), "csv-lines")
    splits = raw.groupBy("FILE_NAME", "_SPLIT").agg(
        F.min("_ID").alias("_FIRST"), F.count(F.lit(1)).alias("_N"))
    earlier = Window.partitionBy("FILE_NAME").orderBy("_SPLIT").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select(
        "FILE_NAME", "_SPLIT", "_FIRST",
        F.coalesce(F.sum("_N").over(earlier), F.lit(0)).alias("_OFFSET"))
    numbered = raw.join(bounded_broadcast(materialize(offsets)), ["FILE_NAME", "_SPLIT"])
    return numbered.select(
        "FILE_NAME",
        (F.col("_OFFSET") + F.col("_ID") - F.col("_FIRST") + 1).alias("LINE_NO"),
        "LINE",
    )


def drop_header_rows(flights: DataFrame) -> DataFrame:
    """Drop flight rows in which any field equals the header text FL_DATE exactly."""
    is_header = F.lit(HEADER_TEXT).isin(*(F.col(c) for c in FLIGHT_FIELDS))
    return flights.filter(~F.coalesce(is_header, F.lit(False)))


# Expected-result SQL (DuckDB, input tables as views) for tests of the header filter.
DROP_HEADER_ROWS_SQL = (
    "SELECT " + ", ".join(f"{c.lower()} AS {c}" for c in FLIGHT_FIELDS)
    + " FROM flight_records WHERE NOT ("
    + " OR ".join(f"{c.lower()} = '{HEADER_TEXT}'" for c in FLIGHT_FIELDS) + ")"
)
