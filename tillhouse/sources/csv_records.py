"""Split CSV text into records and parse the records into the fifty staging fields.

Spark's CSV reader silently repairs invalid quoting, but a corrupt export must be rejected. Files
are therefore split into records first, and each record is validated before Spark parses its
fields. Records have the columns `file_name`, `record_number` (0 for the header) and `record`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from tillhouse.schemas.flat import STAGE_TEXT
from tillhouse.schemas.table import Table

# Atomic and possessive groups don't backtrack, so matching takes linear time and constant stack
# space for any field length. The inner quantifiers are plain greedy, which Java runs much faster.
_FIELD_PATTERN = r'(?>(?:"[^"]*")++|[^",]*)'
_FIELD_IN_FILE_PATTERN = r'(?>(?:"[^"]*")++|[^",\r\n]*)'
_ALL_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(STAGE_TEXT.columns) - 1}}}+\z"
)
VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Skips a byte order mark, then matches up to an unquoted line break or the end of the file.
_RECORD_PATTERN = (
    r'(?:\A\x{FEFF}?+|(?!\z))((?:[^"\r\n]+|"[^"]*"?|\r(?!\n))*+)(?:\r?\n|\z)'
)
# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"smallint": 4, "int": 9, "bigint": 18}

# With a non-empty null marker, `""` parses as an empty string and an unquoted empty field as null.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\x01", "emptyValue": ""}
# Code points that Spark's CSV parser would drop or treat as the null marker or a line ending.
_RESERVED_CODE_POINTS = (0x0000, 0x0001, 0xFEFF, 0xFFFF)


def split_records(chunks_df: DataFrame) -> DataFrame:
    """Explode each chunk's `content` into one row per record, keeping the other columns.

    An empty file counts as an empty header, so every chunk has exactly one record 0.
    """
    records = regexp_extract_all("content", lit(_RECORD_PATTERN), 1)
    other_cols = [column for column in chunks_df.columns if column != "content"]
    return chunks_df.select(
        *other_cols, posexplode(records).alias("place", "record")
    ).selectExpr(
        *other_cols,
        "if(place = 0, 0L, records_before + place) as record_number",
        "record",
    )


def detect_format_error() -> Column:
    """Return a record's format error, or null if valid. A header may have any number of fields."""
    return expr(f"""
        case when record rlike r'{_ALL_FIELDS_PATTERN}' then null
             when not record rlike r'{VALID_QUOTING_PATTERN}' then 'broken quoting'
             when record_number > 0 then 'not {len(STAGE_TEXT.columns)} fields' end
    """)


def plainly_fits(table: Table) -> Column:
    """Return true if a record is well-formed and every field is guaranteed to fit its column type.

    This fast path uses one regex match and no parsing. False is inconclusive: a number close to
    the limit of its type must be cast to check whether it fits.
    """
    return col("record").rlike(rf"\A{_build_record_pattern(table)}\z")


def all_records_fit(table: Table) -> Column:
    """Return true if a chunk's `content` is a header plus records that all pass `plainly_fits`."""
    header = rf"\x{{FEFF}}?+{_FIELD_IN_FILE_PATTERN}(?:,{_FIELD_IN_FILE_PATTERN})*+"
    return col("content").rlike(
        rf"\A{header}(?:\r?\n{_build_record_pattern(table)})*+(?:\r?\n)?\z"
    )


def parse_fields(records_df: DataFrame) -> DataFrame:
    """Add the fifty raw string columns. Their values are undefined for malformed records."""
    has_reserved = reduce(
        or_, (col("record").contains(chr(code)) for code in _RESERVED_CODE_POINTS)
    )
    parsed = from_csv("record", STAGE_TEXT.ddl, _CSV_OPTIONS)
    fields = when(has_reserved, _extract_fields_with_regex()).otherwise(parsed)
    # Using a generator stops the optimizer from inlining the fields into downstream filters, each
    # of which would otherwise reparse the record for every field it references.
    return records_df.select("*", inline(array(fields)))


def _build_record_pattern(table: Table) -> str:
    limits = table.limits
    return ",".join(
        _build_field_pattern(dtype, limits.get(name))
        for name, dtype in table.types.items()
    )


def _build_field_pattern(dtype: str, max_length: int | None) -> str:
    if max_length is not None:
        return rf'(?>"(?:[^"]|""){{0,{max_length}}}+"|[^",\r\n]{{0,{max_length}}})'
    if dtype == "string":
        return _FIELD_IN_FILE_PATTERN
    if dtype in _SAFE_DIGITS:
        digits = f"[0-9]{{1,{_SAFE_DIGITS[dtype]}}}"
    else:
        precision, scale = map(
            int, dtype.removeprefix("decimal(").removesuffix(")").split(",")
        )
        # Reserve one digit in case rounding up carries over.
        digits = rf"[0-9]{{1,{precision - scale - 1}}}(?:\.[0-9]+)?"
    number = f" *[+-]?{digits} *"
    return f'(?>{number}|"{number}"|)'


def _extract_fields_with_regex() -> Column:
    """Extract fields by regex, as a slower fallback for rare records with reserved characters."""
    struct_args = ", ".join(
        f"'{name}', get(f, {i})" for i, name in enumerate(STAGE_TEXT.columns)
    )
    values_sql = f"""
        transform(
            regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),', 1),
            raw -> if(startswith(raw, '"'),
                      replace(substr(raw, 2, length(raw) - 2), '""', '"'),
                      if(raw = '', null, raw)))
    """
    return expr(f"transform(array({values_sql}), f -> named_struct({struct_args}))[0]")
