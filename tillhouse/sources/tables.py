"""Read tables from any supported source, always with their declared schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.concurrency import once
from tillhouse.schemas import star
from tillhouse.schemas.table import Table
from tillhouse.sources.database import Database
from tillhouse.storage.scratch import pin
from tillhouse.storage.tables import TableStore

# A database, the location of a table store, or a folder of `<name>.parquet` extracts.
Source = Database | str

# Default maximum number of files per streaming micro-batch.
FILES_PER_BATCH = 1000

# Extract names for the star schema tables. Other tables use their own names.
EXTRACT_NAMES = {
    star.FACT_SALES: "wh_sales",
    star.DIM_CUSTOMER: "wh_customer",
    star.DIM_SELLER: "wh_seller",
    star.DIM_PRODUCT: "wh_product",
    star.DIM_STORE: "wh_store",
    star.DIM_SUPPLIER: "wh_supplier",
    star.DIM_DATE: "wh_date",
}


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one table from `source`."""
    return make_table_reader(spark, source)(table)


def make_table_reader(
    spark: SparkSession, source: Source
) -> Callable[[Table], DataFrame]:
    """Return a function that reads tables from `source`. Table store reads share one snapshot.

    Database tables are fetched once and materialized. Jobs scan them several times, and a database
    would resend the data each time, might change it between scans, and gives Spark no size
    statistics.
    """
    if isinstance(source, Database):
        return once(lambda table: pin(source.read(spark, table)))
    snapshot = TableStore(spark, source).current()
    if snapshot.number:
        return lambda table: snapshot.read(table.name)
    return lambda table: read_extract(spark, source, table)


def read_extract(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table's Parquet extract from `folder`."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{get_extract_name(table)}")


def stream_extract(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an extract's existing and newly added Parquet files."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{folder}/{{{get_extract_name(table)}}}"
    return (
        make_file_stream_reader(spark, folder, files_per_batch)
        .schema(table.ddl)
        .parquet(pattern)
    )


def make_file_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader for files arriving in `folder`, regardless of modification time.

    By default, Spark ignores files more than a week older than the newest, which would skip a
    backlog moved into the folder. The trade-off is that the stream tracks every file name it has
    seen.
    """
    if TableStore(spark, folder).current().number:
        raise ValueError(
            f"{folder} is a table store; a stream needs a folder where files arrive"
        )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def get_extract_name(table: Table) -> str:
    """Return the name of the Parquet file or folder that holds the table's extract."""
    return f"{EXTRACT_NAMES.get(table, table.name)}.parquet"


class Star:
    """The seven tables of the star schema, each read lazily on access."""

    def __init__(self, spark: SparkSession, read: Callable[[Table], DataFrame]):
        self.spark = spark
        self.read = read

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> "Star":
        """Open the star schema stored in `source`."""
        return cls(spark, make_table_reader(spark, source))

    @property
    def sales(self) -> DataFrame:
        return self.read(star.FACT_SALES)

    @property
    def customers(self) -> DataFrame:
        return self.read(star.DIM_CUSTOMER)

    @property
    def sellers(self) -> DataFrame:
        return self.read(star.DIM_SELLER)

    @property
    def products(self) -> DataFrame:
        return self.read(star.DIM_PRODUCT)

    @property
    def stores(self) -> DataFrame:
        return self.read(star.DIM_STORE)

    @property
    def suppliers(self) -> DataFrame:
        return self.read(star.DIM_SUPPLIER)

    @property
    def dates(self) -> DataFrame:
        return self.read(star.DIM_DATE)
