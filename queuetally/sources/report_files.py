"""Read and write the hourly report as CSV, using the published labels as headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from queuetally import schemas
from queuetally.operators.ranking import with_presorted_position
from queuetally.operators.report import project_report_columns, sort_report

# Labels and IDs may have leading or trailing spaces, which Spark's CSV writer trims by default.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_report(kpis_df: DataFrame, queues: DataFrame, path: str) -> None:
    """Write KPI rows in the storage schema as CSV to the new directory ``path``, partitioned by ``queue_ord``.

    The sort uses range partitioning, so a large queue is written by multiple tasks. Reading a queue's
    files in file name order yields its rows in report order.
    """
    report_df = project_report_columns(sort_report(kpis_df, queues), "queue_ord")
    report_df.write.partitionBy("queue_ord").options(**_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report, mapping labels back to column names and adding each row's ``position`` in file order.

    A mismatched header or malformed value fails the read.
    """
    types_by_label = {
        schemas.LABELS[field.name]: field.dataType for field in schemas.KPI_TABLE
    }
    report_df = (
        spark.read.schema(
            schemas.build_schema(**types_by_label, queue_ord=schemas.COUNT)
        )
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
        .select("*", "_metadata.file_name")
        .toDF(*schemas.KPI_TABLE.names, "queue_ord", "file_name")
    )
    return with_presorted_position(report_df, struct("queue_ord", "file_name")).drop(
        "queue_ord", "file_name"
    )
