"""CSV, Parquet and Avro reading and writing with declared schemas and exact round trips.

* Avro is addressed by its data source class: the short name ``avro`` only resolves when the
  module is registered under that alias, the class name always does.
* CSV is written with a header; jobs read it back with the table's declared schema, and only
  ``scan`` (for exploration) infers column types.
  NULL is written as an unquoted empty field and empty text as ``""``; on reading, the null marker
  is a NUL character that text never holds, so NULL and empty text stay apart. Blanks at either
  end of a value are kept, quotes are doubled, and a value may span lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = ("csv", "parquet", "avro")
FILE_EXTENSIONS = {"csv": ".csv", "parquet": ".parquet", "avro": ".avro"}

ROWS_PER_FILE = 1_000_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def check_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; expected one of {', '.join(FORMATS)}")
    return file_format


def write_as(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path`` in ``file_format``; ``overwrite`` replaces an earlier write.

    CSV files whose values may span lines are read by one task each, so every file is kept to
    ``ROWS_PER_FILE`` rows.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    check_format(file_format)
    if file_format == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif file_format == "parquet":
        writer.parquet(path)
    else:
        writer.format(AVRO).save(path)


def read_as(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: T.StructType,
    glob_filter: str | None = None,
) -> DataFrame:
    """Read ``path`` with the declared ``schema`` (partition columns may be part of it)."""
    reader = spark.read.schema(schema)
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    check_format(file_format)
    if file_format == "csv":
        df = reader.options(**CSV_READ_OPTIONS).csv(path)
    elif file_format == "parquet":
        df = reader.parquet(path)
    else:
        df = reader.format(AVRO).load(path)
    return df.select(*schema.fieldNames())


def scan(spark: SparkSession, path: str, file_format: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of any supported format for exploration.

    Parquet and Avro carry their own schema. CSV without a declared ``schema`` has its column
    types inferred, which costs an extra pass over the files; jobs declare schemas instead.
    """
    if schema is not None:
        return read_as(spark, path, file_format, schema)
    check_format(file_format)
    if file_format == "csv":
        options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
        return spark.read.options(**options).option("inferSchema", "true").csv(path)
    if file_format == "parquet":
        return spark.read.parquet(path)
    return spark.read.format(AVRO).load(path)


def try_read_as(spark: SparkSession, path: str, file_format: str, schema: T.StructType):
    """``read_as``, or None when the folder does not exist."""
    try:
        return read_as(spark, path, file_format, schema)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def data_files(spark: SparkSession, path: str, extension: str) -> list[str]:
    """Data files under ``path`` (recursively) ending in ``extension``; [] if the path is absent.

    This lists file metadata through the Hadoop file system of the path, so it works for any
    Hadoop URI; no file content passes through the driver.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    found = []
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if name.endswith(extension) and not base.startswith(("_", ".")):
            found.append(name)
    return found


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def multiset_equal(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities (NULL equals NULL)."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
