"""Read a table from a directory tree written by this library or an external tool."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructField, StructType

from barotick.schemas import MEASURES
from barotick.sources.files import Files, conform_to_schema
from barotick.sources.table import VERSIONS_DIR, Table, TableSpec

DELTA_LOG = "_delta_log"


def read_tree(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Recursively read the Parquet files under ``folder``, excluding log files and superseded files.

    External tools may store a measure under its JSON key, such as ``windSpeed``; it is mapped to its column name.
    Delta tables require Spark's Delta connector, because only the transaction log identifies their active files.
    """
    files = Files(spark, folder)
    schema = StructType.fromDDL(spec.schema)
    if files.exists(posixpath.join(folder, VERSIONS_DIR)):
        return Table(spark, folder, spec).read()

    renames = {
        field.key: field.name
        for field in MEASURES
        if field.name in schema.names and field.key != field.name
    }
    if files.exists(posixpath.join(folder, DELTA_LOG)):
        return conform_to_schema(
            spark.read.load(folder, "delta").withColumnsRenamed(renames), schema
        )

    read_schema = StructType(
        [
            *schema,
            *[StructField(key, schema[name].dataType) for key, name in renames.items()],
        ]
    )
    df = spark.read.schema(read_schema).parquet(
        folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return df.withColumns(
        {name: coalesce(name, key) for key, name in renames.items()}
    ).select(*schema.names)
