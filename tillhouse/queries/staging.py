"""Queries that load source files into the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import loads
from tillhouse.plans.staging import REJECTED_ROWS, cast_staging_columns
from tillhouse.schemas.flat import STAGE_CAST, STAGE_TEXT, STAGE_TYPED
from tillhouse.storage.scratch import make_scratch_path


def csv_load_text(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source files into text staging, preserving raw values."""
    staging_tables = loads.load_text_staging(
        spark, folder, make_scratch_path(spark, "staging")
    )
    return staging_tables.read(STAGE_TEXT.name)


def csv_load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source files into typed staging, rejecting any file with an invalid value."""
    staging_tables = loads.load_typed_staging(
        spark, folder, make_scratch_path(spark, "staging")
    )
    return staging_tables.read(STAGE_TYPED.name)


def staging_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cast text staging and return each row's numeric and date values and invalid column names."""
    staging_tables = loads.cast_staging(
        spark, folder, make_scratch_path(spark, "staging")
    )
    cast_columns = STAGE_CAST.non_text
    valid_df = staging_tables.read(STAGE_CAST.name).selectExpr(
        *cast_columns, "'' as bad_columns"
    )
    rejected_df = cast_staging_columns(
        staging_tables.read(REJECTED_ROWS).select(*cast_columns, "bad_columns"),
        *cast_columns
    )
    return valid_df.unionByName(rejected_df)
