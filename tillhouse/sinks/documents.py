"""Document sink: collections stored as JSON Lines. Publishing overwrites the collection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from tillhouse.schemas.marts import Mart
from tillhouse.storage.tables import Transaction, Snapshot


def write(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Write one document per row, preserving decimal precision and omitting null fields."""
    txn.replace(
        mart.table.name, rows.selectExpr(*mart.table.columns), file_format="json"
    )


def read_documents(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return each raw JSON `document` along with its parsed fields."""
    raw_df = snapshot.spark.read.text(snapshot.folders(mart.table.name)).toDF(
        "document"
    )
    parsed_df = raw_df.withColumn("fields", from_json("document", mart.table.ddl))
    return parsed_df.select("document", "fields.*")


def read(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return the document fields as columns."""
    return read_documents(snapshot, mart).drop("document")
