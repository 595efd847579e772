"""DuckDB SQL queries for staging, and shared helpers for parsing string columns."""

from tillhouse.schemas.flat import STAGE_CAST, STAGE_TEXT, STAGE_TYPED


def matches_format_sql(column: str, dtype: str) -> str:
    """Build a SQL predicate that checks a string against the format of a numeric or date type."""
    if dtype == "date":
        return f"{try_cast_sql(column, dtype)} IS NOT NULL"
    fraction_pattern = r"(\.[0-9]+)?" if dtype.startswith("decimal") else ""
    return f"regexp_full_match({column}, ' *[+-]?[0-9]+{fraction_pattern} *')"


def try_cast_sql(column: str, dtype: str) -> str:
    """Build SQL that casts a string to a numeric or date type, returning null if it is invalid."""
    if dtype == "date":
        return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                         AND {column} NOT LIKE '%/0000'
                        THEN try_strptime({column}, '%m/%d/%Y')::DATE END"""
    return f"CASE WHEN {matches_format_sql(column, dtype)} THEN try_cast(trim({column}) AS {dtype}) END"


_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",\\n]*)'
_CSV_FILE_PATTERN = f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*\\r?\\n(?:{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{49}}\\r?\\n)*"

CHECKED_FILES = rf"""
SELECT *,
       regexp_full_match(text, '{_CSV_FILE_PATTERN}') AS sound,
       regexp_extract_all(text, '(?:[^"\n]|"[^"]*")*\n')[2:] AS records
FROM (SELECT *, regexp_replace(content, '^\x{{FEFF}}', '')
                || if(ends_with(content, chr(10)), '', chr(13) || chr(10)) AS text
      FROM sale_files)
"""

CSV_LOAD_TEXT = rf"""
WITH records AS (SELECT file_name, unnest(records) AS record FROM ({CHECKED_FILES}) WHERE sound),
fields AS (
    SELECT file_name,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(regexp_replace(record, '\r?\n$', ','), '({_CSV_FIELD_PATTERN}),', 1)
           ] AS f
    FROM records)
SELECT file_name, {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(STAGE_TEXT.columns, 1))}
FROM fields
"""

_TYPED_NUMERIC_COLUMNS = STAGE_TYPED.non_text
_TYPED_ERROR_CONDITIONS = [
    *(
        f"length({name}) > {max_length}"
        for name, max_length in STAGE_TYPED.limits.items()
    ),
    *(
        f"({c} IS NOT NULL AND {try_cast_sql(c, dtype)} IS NULL)"
        for c, dtype in _TYPED_NUMERIC_COLUMNS.items()
    ),
]

CSV_LOAD_TYPED = f"""
WITH texts AS ({CSV_LOAD_TEXT})
SELECT * REPLACE ({", ".join(f"{try_cast_sql(c, dtype)} AS {c}" for c, dtype in _TYPED_NUMERIC_COLUMNS.items())})
FROM texts
WHERE file_name NOT IN (SELECT file_name FROM texts WHERE {" OR ".join(_TYPED_ERROR_CONDITIONS)})
"""

CAST_COLUMNS = STAGE_CAST.non_text
_CAST_ERROR_EXPRS = (
    f"CASE WHEN {name} <> '' AND {try_cast_sql(name, dtype)} IS NULL THEN '{name}' END"
    for name, dtype in CAST_COLUMNS.items()
)

STAGING_CAST = f"""
SELECT {", ".join(f"{try_cast_sql(name, dtype)} AS {name}" for name, dtype in CAST_COLUMNS.items())},
       bad_columns
FROM (SELECT *, concat_ws(',', {", ".join(_CAST_ERROR_EXPRS)}) AS bad_columns FROM stage_text)
"""
