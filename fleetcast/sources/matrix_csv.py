"""The comma-separated matrix hand-off: label first, then the four features, no key.

The export is written by the executors as a folder of CSV part files with a header line each,
replacing the previous export; nothing is collected to the driver. Doubles are written with
enough digits to read back exactly, NULL as an empty field and NaN as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from fleetcast import FEATURES

EXPORT_SCHEMA = StructType(
    [StructField("maintenance", IntegerType())]
    + [StructField(c, DoubleType()) for c in FEATURES]
)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]


def write_matrix_csv(matrix: DataFrame, path: str) -> None:
    """Write the five hand-off columns as CSV with a header, replacing the previous export.

    Doubles are cast to text with Spark's shortest round-trip representation, so they read back
    bit for bit.
    """
    cols = [F.col("maintenance").cast("string").alias("maintenance")]
    cols += [F.col(c).cast("double").cast("string").alias(c) for c in FEATURES]
    (matrix.select(*cols)
     .write.mode("overwrite")
     .option("header", True)
     .option("nullValue", "")
     .option("emptyValue", "")
     .csv(path))


def read_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the declared schema.

    ``enforceSchema=False`` makes Spark check every file's header against the five column names,
    so a file with other or reordered columns fails instead of being misread.
    """
    return (spark.read
            .schema(EXPORT_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("nanValue", "NaN")
            .option("mode", "FAILFAST")
            .csv(path))
