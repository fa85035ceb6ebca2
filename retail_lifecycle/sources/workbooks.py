"""Loading raw workbook sheets (one row per sheet row, cells as text) into
typed invoice lines.

Legacy till workbooks spell their headers differently (``InvoiceNo`` or
``Invoice``, ``Unit Price``, `` Customer ID``), order columns differently and
carry extra columns. Each sheet's header row is normalised (trimmed,
lower-cased, spaces removed) and mapped to the eight invoice-line columns
through the alias table; data rows are then read by position, typed, and
either loaded or quarantined with a reason.

Everything runs as DataFrame operations on the executors. The alias table is
fixed and tiny, and the header map has one short row per sheet: both are
broadcast, so that data rows are typed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import SOURCE_COLUMNS

# Longest text each typed column can hold (characters).
MAX_LENGTH = {"invoice": 20, "stock_code": 20, "country": 50}

# Spreadsheet serial dates count days from this day (the 1900 date system).
SERIAL_EPOCH = "1899-12-30 00:00:00"

_SHEET = ["file_name", "sheet_name"]


def normalized_header(cell: Column) -> Column:
    """Header text trimmed of white space, lower-cased, with every space removed."""
    trimmed = F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, " ", ""))


def normalize_headers(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per sheet, the 0-based position of each of the eight columns, plus counts
    of missing columns and of header cells that map to nothing."""
    sheets = sheet_rows.select(*_SHEET).distinct()
    cells = (sheet_rows.where(F.col("row_no") == 1)
             .select(*_SHEET, F.posexplode("cells").alias("pos", "cell"))
             .withColumn("key", normalized_header(F.col("cell"))))
    alias_map = F.broadcast(aliases.select(F.col("alias").alias("key"), F.col("column_name").alias("aliased")))
    mapped = (cells.join(alias_map, "key", "left")
              .withColumn("column_name",
                          F.when(F.col("key").isin(*SOURCE_COLUMNS), F.col("key")).otherwise(F.col("aliased"))))
    positions = (mapped.groupBy(*_SHEET)
                 .agg(*[F.min(F.when(F.col("column_name") == c, F.col("pos"))).cast("int").alias(f"pos_{c}")
                        for c in SOURCE_COLUMNS],
                      F.count_if(F.col("column_name").isNull()).cast("int").alias("extra_columns")))
    out = sheets.join(positions, _SHEET, "left")
    missing = sum(F.col(f"pos_{c}").isNull().cast("int") for c in SOURCE_COLUMNS)
    return out.select(*_SHEET, *[f"pos_{c}" for c in SOURCE_COLUMNS],
                      missing.cast("int").alias("missing_columns"),
                      F.coalesce(F.col("extra_columns"), F.lit(0)).cast("int").alias("extra_columns"))


def _cell(pos_col: str) -> Column:
    value = F.get(F.col("cells"), F.col(pos_col))
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def union_sheets(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Data rows of every sheet that has all eight columns, as eight text columns.

    ``sheet_rows`` may have a column ``day_offset``, the days by which a workbook's day
    numbers are behind those of the 1900 date system. It is kept, as the cells are.
    """
    headers = normalize_headers(sheet_rows, aliases).where(F.col("missing_columns") == 0)
    data = sheet_rows.where(F.col("row_no") > 1)
    # Without the hint Spark may broadcast the rows of few workbooks instead, and one task would type them all.
    joined = data.join(F.broadcast(headers), _SHEET, "inner")
    offset = [c for c in sheet_rows.columns if c == "day_offset"]
    return joined.select(*_SHEET, "row_no", *[_cell(f"pos_{c}").alias(c) for c in SOURCE_COLUMNS], *offset)


_PARTS = r"^\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_EXPONENT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+\s*$"
_DATE_TEXT = r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\s*$"
_SERIAL = r"^\s*([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _integer(text: Column) -> Column:
    """An integral number ('13085', '13085.0' or '1.3085E4') as int; NULL when it is not one."""
    digits, decimals = F.regexp_extract(text, _PARTS, 1), F.regexp_extract(text, _PARTS, 2)
    exponent = F.when(text.rlike(_EXPONENT), F.regexp_extract(text, _PARTS, 3).try_cast("int")).otherwise(0)
    # The last digit other than 0 must not stand behind the point, however far behind.
    used = F.length(F.regexp_replace(F.concat(digits, decimals), "0+$", ""))
    whole = (text.rlike(_NUMBER) | text.rlike(_EXPONENT)) & ((used == 0) | (used <= F.length(digits) + exponent))
    return F.when(whole, F.trim(text).try_cast("decimal(38,10)")).try_cast("int")


def _timestamp(text: Column, day_offset: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or a serial day number, to the nearest second."""
    def part(i):
        return F.regexp_extract(text, _DATE_TEXT, i).try_cast("int")
    from_text = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)"))
    serial = F.trim(text).try_cast("decimal(20,10)") + day_offset
    seconds = F.round(serial * 86400, 0).cast("long")
    from_serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return (F.when(text.rlike(_DATE_TEXT), from_text)
            .when((text.rlike(_SERIAL) | text.rlike(_EXPONENT)) & serial.between(0, 2958465.9999999999), from_serial))


def _price(text: Column) -> Column:
    """A number rounded half away from zero to cents; NULL when not a number or too large."""
    # The third decimal alone decides, so further ones are cut off and nothing is rounded twice.
    plain = F.regexp_extract(text, r"([+-]?[0-9]*(\.[0-9]{0,3})?)[0-9]*\s*$", 1).try_cast("decimal(38,3)")
    number = F.when(text.rlike(_NUMBER), plain).when(text.rlike(_EXPONENT), F.trim(text).try_cast("decimal(38,20)"))
    return F.round(number, 2).try_cast("decimal(12,2)")


# Columns whose text is converted, and why a row is rejected where that fails; the others stay text.
_CONVERTED = {"quantity": "not an integer", "invoice_date": "not a date", "price": "not a number", "customer_id": "not an integer"}


def _with_typed(text_rows: DataFrame) -> DataFrame:
    """Add ``typed_<column>`` for each converted column: NULL when its text is empty or invalid.

    What follows reads these columns, so that each text is converted once and not for every use of its value.
    """
    day_offset = F.col("day_offset") if "day_offset" in text_rows.columns else F.lit(0)
    typed = F.struct(_integer(F.col("quantity")).alias("typed_quantity"),
                     _timestamp(F.col("invoice_date"), day_offset).alias("typed_invoice_date"),
                     _price(F.col("price")).alias("typed_price"),
                     _integer(F.col("customer_id")).alias("typed_customer_id"))
    # Spark moves filters below plain columns, and would convert texts there once more, but not below inline.
    return text_rows.select("*", F.inline(F.array(typed)))


def _failures() -> dict[str, Column]:
    """Per column that can fail, whether a row's non-empty cell can't be typed."""
    return {c: (F.coalesce(F.length(c) > MAX_LENGTH[c], F.lit(False)) if c in MAX_LENGTH
                else F.col(c).isNotNull() & F.col(f"typed_{c}").isNull())
            for c in SOURCE_COLUMNS if c in MAX_LENGTH or c in _CONVERTED}


def load_workbooks(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed rows of every usable sheet; rows with any cell that fails its type are left out."""
    rows = _with_typed(union_sheets(sheet_rows, aliases))
    for failed in _failures().values():
        rows = rows.where(~failed)
    return rows.select(*_SHEET, "row_no", *[F.col(f"typed_{c}" if c in _CONVERTED else c).alias(c) for c in SOURCE_COLUMNS])


def reject_invalid_sheet_rows(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Quarantine list: sheets lacking a column, and data rows with a cell that cannot be typed."""
    sheets = (normalize_headers(sheet_rows, aliases).where(F.col("missing_columns") > 0)
              .select(*_SHEET, F.lit(None).cast("int").alias("row_no"),
                      F.lit(None).cast("string").alias("column_name"),
                      F.lit(None).cast("string").alias("cell"), F.lit("missing column").alias("reason")))
    # The first cell that fails, in column order.
    first = F.coalesce(*[F.when(failed, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell"),
                                                 F.lit(_CONVERTED.get(c, "too long")).alias("reason")))
                         for c, failed in _failures().items()])
    rows = (_with_typed(union_sheets(sheet_rows, aliases)).withColumn("first", first).where(F.col("first").isNotNull())
            .select(*_SHEET, "row_no", "first.*"))
    return sheets.unionByName(rows)


def as_raw_lines(loaded: DataFrame, loaded_at: Column) -> DataFrame:
    """Loaded workbook rows in the raw invoice-lines layout, stamped with the load time."""
    return loaded.select(*SOURCE_COLUMNS, F.col("file_name").alias("source_file"),
                         loaded_at.cast("timestamp_ntz").alias("loaded_at"))
