"""Headed CSV dumps, the landing area and typed CSV ingestion.

The dump format is the one the source extraction writes: comma-separated,
one header line with the source's column names, NULL as an empty field,
booleans as 1/0, integers in plain decimal, timestamps as
``yyyy-MM-dd HH:mm:ss`` (``.ffffff`` added when the fraction is non-zero),
and text enclosed in double quotes (inner quotes doubled) only when it holds
a comma, a quote, a line break, or starts or ends with a blank.

Lines are formatted with Spark expressions, so the whole dump stays inside
generated code, and written as text; the first line of each file brings the
header with it.  Files hold a bounded number of rows, since one task reads each.

Reading binds fields by position to text columns and casts them with the
tolerant rules of the landing format: integers accept integral decimals
(``1.0``), booleans accept ``1``/``0``, an empty field is NULL and a quoted
empty one is empty text.  A value
that does not parse makes its line bad; bad lines are kept apart with their
text, never dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.spec import FeedSpec

# The low bits of monotonically_increasing_id: the row's place in its task.
_PLACE = (1 << 33) - 1
#: Rows in one file of a dump (about 40 MB of sales lines).
FILE_ROWS = 500_000
# Stands for quoted empty text between the CSV reader and the cast.  Unicode
# keeps this code point free for internal use, so no text holds it.
_EMPTY = "\uFDD0"


def _fmt_timestamp(c: Column) -> Column:
    text = c.cast("string")  # the fraction without its last zeros
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def _fmt_text(c: Column) -> Column:
    needs = c.rlike('[,"\\r\\n]') | c.rlike("^\\s") | c.rlike("\\s$") | (c == "")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def format_field(c: Column, dtype: str) -> Column:
    """One value as dump text (empty for NULL)."""
    if dtype == "boolean":
        v = F.when(c, F.lit("1")).when(~c, F.lit("0"))
    elif dtype.startswith("timestamp"):
        v = _fmt_timestamp(c)
    elif dtype == "date":
        v = F.date_format(c, "yyyy-MM-dd")
    elif dtype == "string":
        v = _fmt_text(c)
    else:
        v = c.cast("string")
    return F.coalesce(v, F.lit(""))


def csv_lines(df: DataFrame) -> Column:
    """The dump line of each row: fields in column order joined by commas."""
    return F.concat_ws(",", *[format_field(F.col(n), t) for n, t in df.dtypes])


def export_csv(
    df: DataFrame, path: str, header: list[str] | tuple[str, ...], mode: str = "errorifexists", compression: str = "none", file_rows: int = FILE_ROWS
) -> str:
    """Write ``df`` as headed CSV files at ``path`` (every file starts with
    the header line) and return the path."""
    if len(header) != len(df.columns):
        raise ValueError(f"header has {len(header)} names for {len(df.columns)} columns")
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE)) % file_rows == 0
    lines = df.select(F.concat(F.when(first, ",".join(header) + "\n").otherwise(""), csv_lines(df)).alias("value"))
    lines.write.mode(mode).option("maxRecordsPerFile", file_rows).text(path, compression=compression)
    return path


def landing_path(landing_root: str, feed: FeedSpec) -> str:
    """A feed's fixed landing folder, named after the feed in lower case."""
    return f"{landing_root.rstrip('/')}/{feed.landing_name}"


def publish(df: DataFrame, landing_root: str, feed: FeedSpec, compression: str = "none") -> str:
    """Publish a snapshot's dump at the feed's landing path, replacing the
    previous one whole (CSV with header, uncompressed by default)."""
    return export_csv(df, landing_path(landing_root, feed), feed.header, mode="overwrite", compression=compression)


def read_text_fields(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Headed CSV files read as text columns ``_c0.._c{n-1}`` (by position).
    Quoted text may hold line breaks, so each file is read by one task;
    ``read_records`` reads one file by several."""
    schema = ", ".join(f"_c{i} string" for i in range(n_fields))
    read = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
    return read.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in read.columns])


# Numbers as the source spells them: no type suffix such as 1.5d, and only
# zeros after the point of an integer.
_INTEGRAL = r"^\s*[+-]?[0-9]+(?:\.0*)?\s*$"
_NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _only(text: Column, characters: str) -> Column:
    """Whether a text has no other characters than these.  Most numbers are plain,
    and this costs far less than a pattern or a decimal."""
    return F.ltrim(text, F.lit(characters)) == ""


def parse_value(text: Column, dtype: str, rounded: bool = False) -> tuple[Column, Column]:
    """(typed value, parse failure) for one text field of the landing format."""
    if dtype in ("bigint", "int"):
        dec = text.try_cast("decimal(38,10)")
        if rounded:
            val = F.when(dec >= 0, F.floor(dec + F.lit(0.5))).otherwise(-F.floor(-dec + F.lit(0.5)))
            ok = dec.isNotNull()
        else:
            val = dec
            ok = dec.isNotNull() & text.rlike(_INTEGRAL)
        val = F.when(ok, val.try_cast("decimal(38,0)")).try_cast(dtype)
        val = F.when(_only(text, "-0123456789"), text.try_cast(dtype)).otherwise(val)
        return val, text.isNotNull() & val.isNull()
    if dtype == "double":
        val = F.when(_only(text, "-.0123456789") | text.rlike(_NUMBER), text.try_cast("double"))
    elif dtype == "boolean":
        val = F.when(text.isin("1", "1.0", "true", "TRUE", "True"), F.lit(True)).when(
            text.isin("0", "0.0", "false", "FALSE", "False"), F.lit(False)
        )
    elif dtype.startswith("timestamp"):
        # the landing format only: yyyy-MM-dd HH:mm:ss with an optional fraction
        shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
        val = F.when(shaped, text.try_cast("timestamp_ntz"))
    elif dtype == "date":
        val = text.try_cast("date")
    else:
        val = text
    return val, text.isNotNull() & val.isNull()


def typed_fields(df: DataFrame, feed: FeedSpec, field_cols: list[str]) -> DataFrame:
    """Cast text fields to the feed's staging types; adds ``_bad`` (a value
    that does not parse, or a text over its limit) beside them."""
    limits = dict(feed.text_limits)
    vals, bads = [], []
    for src, (name, dtype) in zip(field_cols, feed.columns):
        v, b = parse_value(F.col(src), dtype, rounded=name in feed.rounded)
        vals.append(v.alias(name))
        bads.append(b)
        if name in limits:
            bads.append(F.coalesce(F.char_length(F.col(src)) > limits[name], F.lit(False)))
    bad = reduce(lambda a, b: a | b, bads) if bads else F.lit(False)
    keep = [c for c in df.columns if c not in field_cols]
    return df.select(*keep, *vals, bad.alias("_bad"))


def read_csv_typed(spark: SparkSession, path: str, feed: FeedSpec, split_files: bool = False) -> DataFrame:
    """Reload a landed dump by position into typed staging columns, with
    ``_bad`` marking rows that break the schema.

    ``split_files`` has several tasks read one file, for a dump in few large
    files; otherwise each file is read by one task, which needs no shuffle.
    """
    n = len(feed.columns)
    names = [f"_c{i}" for i in range(n)]
    if not split_files:
        return typed_fields(read_text_fields(spark, path, n), feed, names)
    fields, well_formed = split_csv_line(F.col("RECORD"))
    records = read_records(spark, path).select(fields.alias("_f"), well_formed.alias("_wf"))
    shaped = F.col("_wf") & (F.size("_f") == n)
    typed = typed_fields(records.select(shaped.alias("_shaped"), *[unquote(F.get("_f", F.lit(i))).alias(c) for i, c in enumerate(names)]), feed, names)
    return typed.withColumn("_bad", F.col("_bad") | ~F.col("_shaped")).drop("_shaped")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records (RECORD) of headed CSV files, headers and blank lines left
    out, with each file read by as many tasks as it has byte ranges.

    A line break lies inside quoted text if an odd number of quotes precedes
    it in the file.  Each range counts its own quotes, and the running sum over
    the ranges before it tells whether it begins inside quoted text.  Only
    lines of records that hold line breaks are then brought together.  A file
    whose quotes do not balance fails the read, as its records are unknown.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
            value,
            (quotes % 2).alias("odd"),
        )
    )
    # Whether a line begins inside quotes if its range does not, and how many
    # lines up to this one begin outside (or inside) them.
    in_range = Window.partitionBy("file", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("inside", (F.sum("odd").over(in_range) - F.col("odd")) % 2)
    lines = lines.withColumn("n_inside", F.sum("inside").over(in_range)).withColumn("n_lines", F.count("*").over(in_range))

    ranges = lines.groupBy("file", "start").agg(F.sum("odd").alias("odd"), F.sum("inside").alias("inside"), F.count("*").alias("n"))
    by_start = Window.partitionBy("file").orderBy("start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("opens") == 1, F.col("inside")).otherwise(F.col("n") - F.col("inside"))
    ranges = (
        ranges.withColumn("opens", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
        .withColumn("records", F.coalesce(F.sum(begun).over(before), F.lit(0)))
        .withColumn("unbalanced", F.sum("odd").over(Window.partitionBy("file")) % 2 == 1)
    )
    broken = F.raise_error(F.concat(F.lit("quotes do not balance in "), F.col("file"))).cast("bigint")
    ranges = ranges.select("file", "start", "opens", F.when(F.col("unbalanced"), broken).otherwise(F.col("records")).alias("records"))

    here = F.when(F.col("opens") == 1, F.col("n_inside")).otherwise(F.col("n_lines") - F.col("n_inside"))
    placed = lines.join(ranges, ["file", "start"]).withColumn("nth", F.col("records") + here)
    whole = (F.col("inside") == F.col("opens")) & (F.col("odd") == 0)
    parts = placed.where(~whole).groupBy("file", "nth").agg(F.sort_array(F.collect_list(F.struct("start", "at", "value"))).alias("parts"))
    joined = parts.select("nth", F.array_join(F.col("parts.value"), "\n").alias("RECORD"))
    records = placed.where(whole).select("nth", value.alias("RECORD")).unionByName(joined)
    return records.where((F.col("nth") > 1) & (F.col("RECORD") != "")).select("RECORD")


# -- landed lines ---------------------------------------------------------------

# One CSV field after its comma: quoted (quotes doubled inside) or unquoted
# up to the next comma.  The line is matched with a comma put in front, so
# every field, the first one and empty ones included, consumes its comma.
# Possessive, so that a long quoted field costs no recursion.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f",({_QUOTED}|[^,]*)"


def split_csv_line(line: Column) -> tuple[Column, Column]:
    """(fields, well-formed) for one CSV line; quoted fields keep quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    rejoined = F.array_join(fields, ",")
    quoted_ok = F.forall(fields, lambda f: ~f.startswith('"') | f.rlike(f"^{_QUOTED}$"))
    return fields, (rejoined == line) & quoted_ok


def unquote(f: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; empty is NULL."""
    inner = F.regexp_replace(F.regexp_extract(f, '(?s)^"(.*)"$', 1), '""', '"')
    return F.when(f.startswith('"'), inner).when(f == "", F.lit(None)).otherwise(f)


def parse_landed_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse landed CSV lines (FILE_NAME, LINE_NO, LINE) of one feed.

    Line 1 of each file (the header) and blank lines are skipped; a
    trailing carriage return and a leading byte-order mark are ignored.
    Returns FILE_NAME, LINE_NO, the typed columns, and for lines that break the
    schema a REASON and the LINE itself; ``split_parsed`` tells them apart.
    """
    n = len(feed.columns)
    clean = F.regexp_replace(F.regexp_replace(F.col("LINE"), "\\r$", ""), "^\\uFEFF", "")
    body = lines.where(F.col("LINE_NO") > 1).withColumn("_line", clean).where(F.trim(F.col("_line")) != "")
    fields, well_formed = split_csv_line(F.col("_line"))
    body = body.withColumn("_f", fields).withColumn("_wf", well_formed)
    body = body.withColumn("_count_ok", F.size("_f") == n)
    texts = [F.when(F.col("_count_ok"), unquote(F.col("_f")[i])).alias(f"_t{i}") for i in range(n)]
    body = body.select("FILE_NAME", "LINE_NO", "LINE", "_wf", "_count_ok", *texts)
    typed = typed_fields(body, feed, [f"_t{i}" for i in range(n)])
    reason = (
        F.when(~F.col("_wf"), F.lit("malformed quoting"))
        .when(~F.col("_count_ok"), F.lit(f"field count is not {n}"))
        .when(F.col("_bad"), F.lit("value does not fit the schema"))
    )
    return typed.select("FILE_NAME", "LINE_NO", *feed.names, reason.alias("REASON"), F.when(reason.isNotNull(), F.col("LINE")).alias("LINE"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines with their reason) of parsed lines."""
    good = parsed.where("REASON IS NULL").drop("REASON", "LINE")
    bad = parsed.where("REASON IS NOT NULL").select("FILE_NAME", "LINE_NO", "LINE", "REASON")
    return good, bad
