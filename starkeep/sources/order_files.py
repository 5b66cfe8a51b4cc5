"""Parse the text files delivered by branch offices into typed order lines.

The line format is `order_id,customer_id,order_date,product_id,unit_price,quantity`, with the date
as MM/dd/yyyy and no quoting. Malformed lines get a reject reason and never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import parse_us_date
from starkeep.functions.logic import first_matching_label
from starkeep.functions.numbers import parse_id, parse_int, parse_money
from starkeep.functions.text import null_if_empty

FIELD_PARSERS = {
    "order_id": parse_id,
    "customer_id": null_if_empty,
    "order_date": parse_us_date,
    "product_id": parse_id,
    "unit_price": parse_money,
    "quantity": parse_int,
}
FIELDS = tuple(FIELD_PARSERS)
OPTIONAL_FIELDS = ("unit_price", "quantity")

REJECT_REASON_COLUMN = "reject_reason"
SKIPPED_REASON = "skipped"


def split_fields(line: Column | str) -> Column:
    return F.split(line, ",")


def get_trimmed_field(fields: Column | str, name: str) -> Column:
    """Return a field from `split_fields` with spaces trimmed, or null if the field is missing."""
    return F.trim(F.get(fields, FIELDS.index(name)))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` into six typed columns and add a `reject_reason` to every row.

    The reason is null for an accepted line, 'skipped' for a null, blank or header line,
    'field_count' for the wrong number of fields, and otherwise the name of the first invalid field.
    The typed columns are null unless the line is accepted.
    """
    raw_line = F.col("raw_line")
    raw_fields = {name: get_trimmed_field("_fields", name) for name in FIELDS}
    typed_fields = {
        name: parser(raw_fields[name]) for name, parser in FIELD_PARSERS.items()
    }
    typed_df = lines_df.withColumn("_fields", split_fields(raw_line)).withColumns(
        typed_fields
    )

    is_invalid = {name: F.isnull(name) for name in FIELDS}
    is_invalid.update(
        {name: is_invalid[name] & (raw_fields[name] != "") for name in OPTIONAL_FIELDS}
    )
    is_skipped = (
        raw_line.isNull() | (F.trim(raw_line) == "") | raw_line.startswith("order_id,")
    )
    reason = first_matching_label(
        {
            SKIPPED_REASON: is_skipped,
            "field_count": F.size("_fields") != len(FIELDS),
            **is_invalid,
        }
    )
    # The explode generator blocks predicate pushdown. Without it, each filter on the reason would
    # be pushed down with its own copy of all the parsing expressions.
    parsed_df = typed_df.withColumn(REJECT_REASON_COLUMN, F.explode(F.array(reason)))
    value_columns = [
        F.when(F.isnull(REJECT_REASON_COLUMN), F.col(name)).alias(name)
        for name in FIELDS
    ]
    return parsed_df.select(*lines_df.columns, *value_columns, REJECT_REASON_COLUMN)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, without their raw text."""
    return parsed_df.filter(F.isnull(REJECT_REASON_COLUMN)).drop(
        "raw_line", REJECT_REASON_COLUMN
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and reject reason."""
    return parsed_df.filter(F.col(REJECT_REASON_COLUMN) != SKIPPED_REASON).drop(*FIELDS)
