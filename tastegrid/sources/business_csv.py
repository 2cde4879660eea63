"""Read and write business listings as CSV, and parse feeds of individual lines that may be malformed."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    when,
)

from tastegrid.sources.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS, require_columns

HEADER = ",".join(BUSINESS_FIELDS)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without a dedicated null marker, the reader would also parse a quoted empty string as null.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0"}

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes. The quantifiers
# are possessive, so a long or unterminated field is scanned in linear time without growing the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(BUSINESS_FIELDS)) + r"\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def read_business_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header into typed business rows.

    Columns are matched by name, and those without a declared type are read as strings. Every file must
    have the same header. Values that cannot be parsed as their type become null. Set `multiline` only if
    quoted fields contain line breaks, because Spark then cannot split a file across tasks.
    """
    raw_df = require_columns(
        spark.read.options(**_READ_OPTIONS).csv(path), BUSINESS_COLUMNS, path
    )
    schema = ", ".join(
        f"`{name}` {BUSINESS_FIELDS.get(name, 'string')}" for name in raw_df.columns
    )
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema, multiLine=multiline, enforceSchema=False
    )


def write_business_csv(businesses: DataFrame, path: str) -> bool:
    """Write businesses as CSV to a new folder, and return whether `read_business_csv` will need `multiline`."""
    observation = Observation()
    has_newline = concat_ws("", *businesses.columns).rlike(r"[\r\n]")
    businesses.observe(
        observation, count_if(has_newline).alias("breaks")
    ).write.options(**_CSV_OPTIONS).csv(path)
    return observation.get["breaks"] > 0


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _is_invalid_coordinate(value: Column, max_degrees: int) -> Column:
    return value.isNotNull() & ~(
        value.rlike(_DECIMAL_PATTERN) & (F.abs(value.try_cast("double")) <= max_degrees)
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed's `line` column into typed business fields and a `problem` error code.

    Empty lines and headers are skipped. `problem` is 'malformed', 'no_id', 'bad_coordinate' or null,
    and all business fields of an invalid line are null. Spark's CSV reader silently repairs stray quotes,
    so each line is validated against the record regex instead.
    """
    line = col("line")
    fields = when(
        line.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    error_code = (
        when(col("fields").isNull(), "malformed")
        .when(col("business_id").isNull(), "no_id")
        .when(_is_invalid_coordinate(col("latitude"), 90), "bad_coordinate")
        .when(_is_invalid_coordinate(col("longitude"), 180), "bad_coordinate")
    )
    is_valid = col("problem").isNull()
    return (
        feed.filter(~line.isin("", HEADER))
        .withColumn("fields", fields)
        .withColumns(
            {name: _unquote(col("fields")[i]) for i, name in enumerate(BUSINESS_FIELDS)}
        )
        .withColumn("problem", error_code)
        .withColumns(
            {
                name: when(is_valid, col(name)).cast(dtype)
                for name, dtype in BUSINESS_FIELDS.items()
            }
        )
        .drop("fields")
    )
