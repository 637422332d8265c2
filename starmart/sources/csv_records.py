"""Parse CSV records from any source into typed rows matching a feed's schema.

Fields are mapped by header name, in any order. Absent columns, missing trailing fields and missing-value tokens
become null; all other text is preserved exactly. Types come from the feed and are never inferred. Malformed records
are retained with null feed columns and ``problem`` set to the first applicable error:

* ``unknown_column``: the header contains a column that is not in the feed's schema;
* ``extra_fields``: the record has more fields than the header;
* ``bad_value``: a date, timestamp or number has an unsupported format, is invalid or is out of range for its type.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.functions.literals import sql_text, sql_string_literals
from starmart.sources.feeds import DATE, INTEGER, NUMBER, TEXT, TIME, Feed

PARSE_ERROR_COLUMN = "problem"
PARSE_ERROR_TYPES = ("unknown_column", "extra_fields", "bad_value")

# Record lineage: the source file and raw text, plus the watermark value if that field can be parsed.
ORIGIN_COLUMN = "origin"
ORIGIN_TYPE = (
    f"struct<file_name:string,csv_header:string,csv_text:string,watermark_value:{TIME}>"
)

# Array columns added by ``split_records``: the header names and the unquoted field values.
NAMES, FIELDS = "_names", "_fields"

# Field values treated as null, whether or not they are quoted.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regexes for each type's accepted formats. The basic formats allow whole seconds and decimals without an exponent;
# the precise formats also accept those found in database and DataFrame library exports.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
BASIC_FORMATS = {
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r"( \d\d:\d\d:\d\d)?",
    NUMBER: r"-?\d+(\.\d+)?",
    INTEGER: r"-?\d+",
}
PRECISE_FORMATS = BASIC_FORMATS | {
    TIME: _DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
    NUMBER: r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
}


def header_names(header: str) -> list[str]:
    return [name.strip('"') for name in header.split(",")]


def split_records(records_df: DataFrame) -> DataFrame:
    """Replace ``csv_header`` and ``csv_text`` with arrays of header names and unquoted field values.

    Quoted fields may contain commas, line breaks and doubled quotes. Quotes anywhere else are literal characters.
    """
    raw_fields_sql = """regexp_extract_all(concat(csv_text, ','), '((?>"(?>[^"]*)(?>""[^"]*)*+")?[^,]*),')"""
    unquote_sql = """field -> if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    # A plain split is several times faster, and is correct if no field is quoted, or all are and none contains a quote.
    fields_sql = f"""
        CASE WHEN NOT contains(csv_text, '"') THEN split(csv_text, ',')
             WHEN NOT contains(array_join(_quoted, ''), '"') THEN _quoted
             ELSE transform({raw_fields_sql}, {unquote_sql}) END"""
    quoted_sql = """if(csv_text LIKE '"%"', split(substr(csv_text, 2, length(csv_text) - 2), '","'), NULL)"""
    return records_df.selectExpr("*", f"{quoted_sql} AS _quoted").selectExpr(
        "* EXCEPT (csv_header, csv_text, _quoted)",
        f"""split(btrim(csv_header, '"'), '"*,"*') AS {NAMES}""",
        f"{fields_sql} AS {FIELDS}",
    )


def with_text_columns(split_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's columns to split records as strings, converting missing-value tokens to null."""
    fields_df = split_df.selectExpr(
        "*",
        *(
            f"get({FIELDS}, int(array_position({NAMES}, '{column}')) - 1) AS {column}"
            for column in feed.columns
        ),
    )
    null_tokens = sql_string_literals(MISSING_VALUE_TOKENS)
    return fields_df.selectExpr(
        *split_df.columns,
        *(
            f"if({column} IN ({null_tokens}), NULL, {column}) AS {column}"
            for column in feed.columns
        ),
    )


def cast_records(
    split_df: DataFrame,
    feed: Feed,
    formats: Mapping[str, str] = BASIC_FORMATS,
    ignore_unknown_columns: bool = False,
    timestamp_patterns: Sequence[str] = (),
) -> DataFrame:
    """Cast split records to the feed's schema, returning pass-through columns, ``problem`` and the feed's columns.

    ``timestamp_patterns`` lists additional accepted timestamp patterns, such as ``dd/MM/yyyy HH:mm``.
    """
    passthrough_columns = [
        column
        for column in split_df.columns
        if column not in (NAMES, FIELDS, ORIGIN_COLUMN)
    ]
    aliases = {
        column: f"_parsed_{column}"
        for column, data_type in feed.columns.items()
        if data_type != TEXT
    }
    parse_exprs = [
        f"{_parse_column_sql(name, feed.columns[name], formats, timestamp_patterns)} AS {aliases[name]}"
        for name in aliases
    ]
    bad_value_conditions = [
        f"({column} IS NOT NULL AND {alias} IS NULL)"
        for column, alias in aliases.items()
    ]
    has_unknown_column = (
        f"size(array_except({NAMES}, array({sql_string_literals(feed.columns)}))) > 0"
    )
    parse_error_sql = f"""
        CASE WHEN {not ignore_unknown_columns} AND {has_unknown_column} THEN 'unknown_column'
             WHEN size({FIELDS}) > size({NAMES}) THEN 'extra_fields'
             WHEN {" OR ".join(bad_value_conditions) or "false"} THEN 'bad_value' END"""
    values_sql = ", ".join(
        f"if({PARSE_ERROR_COLUMN} IS NULL, {aliases.get(name, name)}, NULL) AS {name}"
        for name in feed.columns
    )
    if ORIGIN_COLUMN in split_df.columns:
        watermark_value = aliases.get(feed.watermark_column, "NULL")
        passthrough_columns.append(
            f"CAST(struct({ORIGIN_COLUMN}.*, {watermark_value}) AS {ORIGIN_TYPE}) AS {ORIGIN_COLUMN}"
        )
    # The inline() generator blocks predicate pushdown. Without it, a filter on any of these columns would be rewritten
    # to split the record again for each field it references.
    return (
        with_text_columns(split_df, feed)
        .selectExpr("*", *parse_exprs)
        .selectExpr("*", f"{parse_error_sql} AS {PARSE_ERROR_COLUMN}")
        .selectExpr(
            *passthrough_columns,
            f"inline(array(struct({PARSE_ERROR_COLUMN}, {values_sql})))",
        )
    )


def parse_records(
    records_df: DataFrame,
    feed: Feed,
    formats: Mapping[str, str] = BASIC_FORMATS,
    ignore_unknown_columns: bool = False,
    timestamp_patterns: Sequence[str] = (),
) -> DataFrame:
    """Replace ``file_name``, ``csv_header`` and ``csv_text`` with ``origin``, ``problem`` and the feed's columns."""
    with_origin_df = records_df.selectExpr(
        "* EXCEPT (file_name)",
        f"struct(file_name, csv_header, csv_text) AS {ORIGIN_COLUMN}",
    )
    return cast_records(
        split_records(with_origin_df),
        feed,
        formats,
        ignore_unknown_columns,
        timestamp_patterns,
    )


def read_records(
    records_df: DataFrame, feed: Feed, formats: Mapping[str, str] = BASIC_FORMATS
) -> DataFrame:
    """Parse one feed's records in a table with ``record_id``, ``feed_name``, ``csv_header`` and ``csv_text``."""
    feed_df = records_df.filter(records_df.feed_name == feed.name).select(
        "record_id", "csv_header", "csv_text"
    )
    return cast_records(split_records(feed_df), feed, formats)


def _parse_column_sql(
    column: str,
    data_type: str,
    formats: Mapping[str, str],
    timestamp_patterns: Sequence[str],
) -> str:
    """Build a SQL expression that parses a string column, yielding null if no accepted format matches."""
    parse_exprs = [
        rf"if({column} RLIKE r'\A{formats[data_type]}\z', try_cast({column} AS {data_type}), NULL)"
    ]
    for pattern in timestamp_patterns if data_type == TIME else ():
        # from_json is the only pattern-based parser that neither raises nor converts via the session time zone.
        options = f"map('timestampNTZFormat', {sql_text(pattern)})"
        parse_exprs.append(
            f"from_json(to_json(named_struct('time', {column})), 'time {TIME}', {options}).time"
        )
    return f"coalesce({', '.join(parse_exprs)})"
