"""Load CSV records into the staging tables and cast staged strings to their target types.

Each file loads atomically. A partial load would look like a complete day of sales, and resending
the file would duplicate the rows already loaded. The first pass therefore finds invalid files, and
the second parses the remaining ones. A single pattern match over its text validates a clean file;
only files that fail this check are validated record by record.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.conversion import convert, with_typed_columns
from tillhouse.functions.missing import all_not_null, all_non_empty
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.schemas.flat import STAGE_CAST
from tillhouse.schemas.table import Table
from tillhouse.sources.csv_records import (
    all_records_fit,
    detect_format_error,
    plainly_fits,
    split_records,
    parse_fields,
)
from tillhouse.sources.deliveries import Deliveries
from tillhouse.storage.scratch import pin
from tillhouse.storage.tables import Transaction

REJECTED_FILES = "rejected_files"
REJECTED_ROWS = "rejected_rows"
REJECTED_SALES = "rejected_sales"

NOT_UTF8 = "not UTF-8"
# Invalid records are truncated to this length in the quarantine table.
_MAX_EXCERPT_CHARS = 10_000

# Required sale fields in staging, mapped to their names after casting.
_SALE_FIELDS = {
    "sale_date": "sale_date",
    "sale_customer_id": "customer_id",
    "sale_seller_id": "seller_id",
    "sale_product_id": "product_id",
    "sale_quantity": "quantity",
    "sale_total_price": "total_price",
}


def write_staging(deliveries: Deliveries, table: Table, txn: Transaction) -> DataFrame:
    """Overwrite text or typed staging with the delivered records, and quarantine invalid files.

    Returns the listing of discovered files.
    """
    files = deliveries.files()
    quarantine = partial(txn.replace, REJECTED_FILES)
    txn.replace(table.name, load_staging_rows(deliveries, files, table, quarantine))
    return files


def load_staging_rows(
    deliveries: Deliveries,
    files: DataFrame,
    table: Table,
    quarantine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `file_name` and the text or typed staging columns for each record in a valid file.

    The listing of invalid files is passed to `quarantine`, which writes it and returns the stored
    table.
    """
    splits = deliveries.pieces(files)
    rejected = quarantine(find_invalid_files(deliveries.read(splits), table))
    valid_splits = lookup(
        splits, LookupSpec(rejected.select("file_name"), ["file_name"], "left_anti")
    )
    records = split_records(deliveries.read(valid_splits)).filter("record_number > 0")
    # All remaining numeric values have been validated, so plain casts are safe.
    return table.conform(
        parse_fields(records.select("file_name", "record")), "file_name"
    )


def find_invalid_files(splits: DataFrame, table: Table) -> DataFrame:
    """Return each file that fails validation for `table`, with the `reason` and error location.

    The location is `bad_offset` for a non-UTF-8 file, and otherwise the first invalid `record`.
    """
    passes_precheck = col("bad_offset").isNull() & all_records_fit(table)
    # Wrapping the check in a generator prevents predicate pushdown into the read tasks.
    suspect_splits = splits.withColumn("clear", explode(array(passes_precheck))).filter(
        "not clear"
    )
    has_encoding_error = col("bad_offset").isNotNull()
    records = split_records(suspect_splits).filter(
        when(has_encoding_error, col("record_number") == 0).otherwise(
            ~plainly_fits(table)
        )
    )
    error_exprs = [when(has_encoding_error, NOT_UTF8), detect_format_error()]
    if table.non_text:
        records = with_typed_columns(parse_fields(records), table.non_text)
        error_exprs.append(_value_error_expr(table))
    first_error_sql = f"""min(struct(bad_offset is null as is_text, offset, record_number, reason,
                           left(record, {_MAX_EXCERPT_CHARS}) as record, bad_offset)) as first"""
    return (
        records.withColumn("reason", coalesce(*error_exprs))
        .filter("reason is not null")
        .groupBy("file_name")
        .agg(expr(first_error_sql))
        .selectExpr(
            "file_name",
            "first.reason",
            "if(first.is_text, first.record_number, null) as record_number",
            "if(first.is_text, first.record, null) as record",
            "first.bad_offset",
        )
    )


def write_cast_staging(staging: DataFrame, txn: Transaction) -> None:
    """Write valid rows cast to the snowflake's types, and quarantine the rest as raw strings."""
    types = STAGE_CAST.non_text
    all_casts_valid = " and ".join(
        f"(typed_{c} is not null or coalesce({c}, '') = '')" for c in types
    )
    valid_rows = _select_cast_columns(
        with_typed_columns(staging, types).filter(all_casts_valid), staging.columns
    )
    cast_errors = {
        name: all_non_empty(name) & convert(name, dtype).isNull()
        for name, dtype in types.items()
    }
    invalid_rows = _find_invalid_rows(staging, cast_errors, "bad_columns")
    run_concurrently(
        txn.spark,
        lambda: txn.replace(STAGE_CAST.name, valid_rows),
        lambda: txn.replace(REJECTED_ROWS, invalid_rows),
    )


def cast_staging_columns(staging: DataFrame, *columns: str) -> DataFrame:
    """Cast the given string columns to the snowflake's types. Unparseable values become null."""
    return _select_cast_columns(
        with_typed_columns(staging, _get_cast_types(*columns)), staging.columns
    )


def parse_valid_sales(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the date, three ids and two measures, keeping the rows where all six are valid."""
    sales = cast_staging_columns(
        staging.select(*extra_columns, *_SALE_FIELDS), *_SALE_FIELDS
    )
    return sales.filter(all_not_null(*_SALE_FIELDS)).withColumnsRenamed(_SALE_FIELDS)


def validate_sales(staging: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cast the six required sale fields once and materialize the result.

    The result feeds `get_accepted_sales` and `rejected_sales`. Only invalid rows keep their raw
    strings, in the `rejected` struct.
    """
    null_checks = [col(f"typed_{name}").isNull() for name in _SALE_FIELDS]
    invalid_fields = concat_ws(",", *map(when, null_checks, _SALE_FIELDS))
    reason = concat(lit("missing or unreadable: "), invalid_fields).alias("reason")
    return pin(
        with_typed_columns(staging, _get_cast_types(*_SALE_FIELDS)).select(
            *extra_columns,
            *(
                col(f"typed_{source}").alias(target)
                for source, target in _SALE_FIELDS.items()
            ),
            when(reduce(or_, null_checks), struct(*staging.columns, reason)).alias(
                "rejected"
            ),
        )
    )


def get_accepted_sales(validated_sales: DataFrame) -> DataFrame:
    """Return the sales that passed validation, matching `parse_valid_sales` on the same input."""
    return validated_sales.filter(all_not_null(*_SALE_FIELDS.values())).drop("rejected")


def rejected_sales(validated_sales: DataFrame) -> DataFrame:
    """Return the original rows that failed validation, with the rejection `reason`."""
    return validated_sales.filter("rejected is not null").select("rejected.*")


def _find_invalid_rows(
    df: DataFrame, error_conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return rows matching any error condition, with a comma-separated column of error names."""
    error_names = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    return df.filter(reduce(or_, error_conditions.values())).withColumn(
        output_column, error_names
    )


def _value_error_expr(table: Table) -> Column:
    length_cases = (
        f"when length({column}) > {limit} then '{column} is longer than {limit} characters'"
        for column, limit in table.limits.items()
    )
    cast_cases = (
        f"when {column} is not null and typed_{column} is null then '{column} is no {dtype}'"
        for column, dtype in table.non_text.items()
    )
    cases = " ".join((*length_cases, *cast_cases))
    return expr(f"case when record_number = 0 then null {cases} end")


def _get_cast_types(*columns: str) -> dict[str, str]:
    return {column: STAGE_CAST.columns[column] for column in columns}


def _select_cast_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select `columns`, replacing each with its `typed_` counterpart where one exists."""
    available = set(df.columns)
    return df.selectExpr(
        *(
            f"typed_{name} as {name}" if f"typed_{name}" in available else name
            for name in columns
        )
    )
