"""Parse CSV lines into typed records.

Files are first read as plain text lines, so that a malformed line can be preserved verbatim and
an unclosed quote cannot consume the following lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanloom.functions.conditions import any_of, with_pushdown_barrier
from loanloom.functions.parsing import parse_value
from loanloom.functions.text import is_blank, is_full_match, trim_to_null

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

HEADER_LINE = 1

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive so that matching a very long line neither backtracks nor overflows the stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Doubling a quote is the only escape sequence. By default, the parser would treat U+0000 as a
# second escape character and drop it; U+FFFF is a noncharacter that should never occur in text.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\uffff"}


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines_df.where((F.col("line_no") != HEADER_LINE) & ~is_blank("line_text"))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace `line_text` with the schema's columns (matched by position), `status` and `raw_line`.

    The status is `malformed` if the quoting or field count is wrong, and `bad_value` if a field
    cannot be parsed as its type. In both cases, `raw_line` holds the original text and the parsed
    fields must not be used. Values are trimmed of spaces, and empty values become null.
    """
    is_well_formed = is_full_match(
        "line_text", f"{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}"
    )
    # The parser strips a byte order mark from whichever line a task reads first. Prepending a dummy
    # field keeps the parsed values independent of partitioning.
    string_schema = StructType(
        [StructField(name, StringType()) for name in ["_front", *schema.names]]
    )
    padded_line = F.concat(F.lit(","), "line_text")
    fields = F.when(
        is_well_formed, F.from_csv(padded_line, string_schema.toDDL(), QUOTE_OPTIONS)
    )

    trimmed_values = {
        name: trim_to_null(F.col("_fields")[name]) for name in schema.names
    }
    typed_values = {
        field.name: parse_value(trimmed_values[field.name], field.dataType)
        for field in schema
    }
    has_bad_value = any_of(
        trimmed_values[field.name].isNotNull() & F.col(field.name).isNull()
        for field in schema
        if field.dataType != StringType()
    )
    status = (
        F.when(F.col("_fields").isNull(), MALFORMED)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    return (
        lines_df.withColumn("_fields", with_pushdown_barrier(fields))
        .withColumns(typed_values)
        .withColumn("status", status)
        .withColumn("raw_line", F.when(F.col("status") != OK, F.col("line_text")))
        .drop("_fields", "line_text")
    )
