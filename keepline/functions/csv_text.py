"""Strict CSV parsing and validation for files with differing schemas.

Spark's CSV reader requires one schema for all files and repairs malformed input where it can.
These expressions do no repair, so a loader can report exactly why it rejected a line.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_REST_OF_QUOTED = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_LOOSE_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,]*+)'
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Return null if a quoted field is unterminated or has trailing text.

    A quote is special only at the start of a field.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, _unquote)
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. Text after a closing quote extends to the next comma."""
    first_field = _REST_OF_QUOTED if starts_in_quotes else _LOOSE_FIELD
    return F.when(
        line.contains('"'), ~line.rlike(rf"\A{first_field}(?:,{_LOOSE_FIELD})*+\z")
    ).otherwise(starts_in_quotes)


@dataclass(frozen=True)
class FieldFormat:
    """A Spark data type and the regex that a raw value must fully match to be cast to it."""

    data_type: str
    pattern: str | None = None

    def parse(self, text: Column) -> Column:
        """Cast the text to the data type, returning null if it does not match this format."""
        if self.pattern is None:
            return text
        return F.when(
            text.rlike(rf"\A(?:{self.pattern})\z"), text.try_cast(self.data_type)
        )


TEXT = FieldFormat("string")
FLAG = FieldFormat("int", "[01]")
INTEGER = FieldFormat("int", r"-?\d{1,9}")
LONG_INTEGER = FieldFormat("bigint", r"-?\d{1,18}")
MEASUREMENT = FieldFormat("double", r"-?\d{1,9}(?:\.\d+)?")
NUMBER = FieldFormat("double", r"-?\d+(?:\.\d+)?")
MONEY = FieldFormat("decimal(18,2)", r"-?\d{1,16}(?:\.\d{1,2})?")
DATE = FieldFormat("date", _DATE)
TIMESTAMP = FieldFormat("timestamp_ntz", rf"{_DATE}(?:[ T]{_TIME})?")
