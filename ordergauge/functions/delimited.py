"""Strict parsing of delimited records.

Spark's CSV reader repairs stray quotes and accepts ``1e5``, ``NaN`` and partial timestamps. A load
must reject those and report their location, so these expressions split and cast records instead.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ordergauge import schemas

# Possessive quantifiers keep matching linear and avoid recursion on long strings.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'

# Patterns that a non-null field must match before it is cast to each type.
_INTEGER_PATTERN = r"-?\d++"
_TYPE_PATTERNS = {
    schemas.INT: _INTEGER_PATTERN,
    schemas.LONG: _INTEGER_PATTERN,
    schemas.DOUBLE: r"-?\d++(?:\.\d++)?",
    schemas.TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
_FULL_PRECISION_PATTERNS = _TYPE_PATTERNS | {
    schemas.DOUBLE: rf"(?:{_TYPE_PATTERNS[schemas.DOUBLE]}(?:[eE][-+]?\d++)?|-?Infinity|NaN)",
    schemas.TIMESTAMP: _TYPE_PATTERNS[schemas.TIMESTAMP] + r"(?:\.\d{1,6})?",
}

# Patterns that guarantee a valid cast. They exclude 29 February and numbers near the type's limit.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_FAST_PATH_PATTERNS = {
    schemas.INT: r"-?\d{1,9}+",
    schemas.LONG: r"-?\d{1,18}+",
    schemas.DOUBLE: _TYPE_PATTERNS[schemas.DOUBLE],
    schemas.TIMESTAMP: rf"[1-9]\d{{3}}-(?:{_MONTH_AND_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


@dataclass(frozen=True)
class FileFormat:
    """Delimited file options. Any field may be double-quoted, with inner quotes doubled.

    ``null_tokens`` are read as null whether quoted or not. ``full_precision`` allows the formats
    needed for a lossless export: fractional seconds, exponents, ``Infinity`` and ``NaN``.
    """

    delimiter: str = ","
    header_lines: int = 1
    null_tokens: Sequence[str] = ("", "NULL")
    full_precision: bool = False

    def __post_init__(self):
        if not re.fullmatch(r'[^\w"\r\n.: -]', self.delimiter):
            raise ValueError(
                "the delimiter has to be one sign that no number or time contains"
            )
        if any(set(token) & {self.delimiter, *'"\r\n'} for token in self.null_tokens):
            raise ValueError(
                "a null token must not hold the delimiter, a quote or a line break"
            )

    @property
    def separator(self) -> str:
        """The delimiter as a regular expression."""
        return re.escape(self.delimiter)

    @property
    def field(self) -> str:
        """A regular expression for one well-formed field, quoted or unquoted."""
        return rf'(?>"{QUOTED_TEXT}"|[^"{self.separator}\r\n]*+)'


CSV = FileFormat()


def passes_fast_validation(
    record: Column, schema: StructType, fmt: FileFormat = CSV
) -> Column:
    """Validate with a single regex that accepts nearly all valid records and no invalid ones."""
    nulls = [re.escape(token) for token in fmt.null_tokens]
    unquoted = {
        dtype: "|".join([regex, *nulls]) for dtype, regex in _FAST_PATH_PATTERNS.items()
    }
    patterns = {
        dtype: f'(?:{regex}|"(?:{regex})")' for dtype, regex in unquoted.items()
    }
    record_pattern = fmt.separator.join(
        patterns.get(field.dataType, fmt.field) for field in schema
    )
    return record.rlike(rf"\A{record_pattern}\z")


def split_well_formed_record(record: Column, fmt: FileFormat = CSV) -> Column:
    """Split a record into fields and strip outer quotes. Assumes that the quoting is valid."""
    pattern = rf'"?+((?<="){QUOTED_TEXT}|[^{fmt.separator}]*+)"?+{fmt.separator}'
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(fmt.delimiter)), F.lit(pattern), 1
    )
    return F.when(record.contains('"'), fields).otherwise(
        F.split(record, fmt.separator)
    )


def split_fields(record: Column, fmt: FileFormat = CSV) -> Column:
    """Split a record into fields and strip outer quotes; return null for malformed quoting."""
    is_well_formed = record.rlike(rf"\A{fmt.field}(?:{fmt.separator}{fmt.field})*+\z")
    return F.when(is_well_formed, split_well_formed_record(record, fmt))


def decode_field(field: Column, fmt: FileFormat = CSV) -> Column:
    """Unescape doubled quotes and convert null tokens to null."""
    return F.when(
        ~field.isin(*fmt.null_tokens), F.replace(field, F.lit('""'), F.lit('"'))
    )


def parse_typed_value(
    text: Column, data_type: DataType, fmt: FileFormat = CSV
) -> Column:
    """Cast text to ``data_type``; return null if it is malformed, invalid or out of range."""
    if data_type == schemas.STRING:
        return text
    pattern = (_FULL_PRECISION_PATTERNS if fmt.full_precision else _TYPE_PATTERNS)[
        data_type
    ]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def misfits(text: Column, data_type: DataType, fmt: FileFormat = CSV) -> Column:
    """Return true for non-null text that cannot be parsed as ``data_type``."""
    return text.isNotNull() & parse_typed_value(text, data_type, fmt).isNull()
