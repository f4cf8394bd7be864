"""Building, publishing, declaring and loading the star-schema warehouse in three formats.

Layout: every star table lives in ``<root>/<table>/<format>`` for the formats csv, parquet and
avro, partitioned by transfer year where the table says so. Each table is computed once: it is
written as Parquet, and the CSV and Avro copies are written from that Parquet copy, so the
transformations never run three times. Counts reported by these jobs are read back from the
written folders.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.plans import insights, models
from starhouse.schemas import AVRO_RECORDS, CORE_STAR_TABLES, STAR_BUILD_ORDER, STAR_TABLES
from starhouse.session import work_dir
from starhouse.sources.catalog import declare_table
from starhouse.sources.formats import (
    AVRO, FILE_EXTENSIONS, FORMATS, check_format, data_files, multiset_equal, read_as,
    try_read_as, write_as,
)
from starhouse.sources.tables import read_tables

STAR_INPUTS = ["competitions", "clubs", "players", "transfers", "appearances"]
PUBLISHED_FORMATS = ("csv", "parquet")


def star_tables(raw: dict[str, DataFrame], names: list[str] | None = None) -> dict[str, DataFrame]:
    """The star tables (all by default) from the raw tables, in build order: dimensions first."""
    builders = {
        "club_dim": lambda: models.club_dim(raw["clubs"]),
        "competition_dim": lambda: models.competition_dim(raw["competitions"]),
        "player_dim": lambda: models.player_dim(raw["players"], raw["appearances"]),
        "time_dim": lambda: models.time_dim(raw["transfers"]),
        "player_career_dim": lambda: models.player_career_dim(raw["players"], raw["appearances"]),
        "club_dim_enriched": lambda: models.club_dim_enriched(raw["clubs"], raw["competitions"]),
        "transfer_fact": lambda: models.transfer_fact(raw["transfers"]),
        "transfer_fact_detail": lambda: models.transfer_fact_detail(
            raw["transfers"], raw["players"], raw["appearances"]
        ),
        "transfer_fact_merged": lambda: models.transfer_fact_merged(raw["transfers"]),
    }
    wanted = names or STAR_BUILD_ORDER
    return {name: builders[name]() for name in STAR_BUILD_ORDER if name in wanted}


# --- storage layout --------------------------------------------------------------------------

def table_folder(root: str, table: str, file_format: str) -> str:
    return f"{root.rstrip('/')}/{table}/{file_format}"


def storage_schema(table: str) -> T.StructType:
    """The declared schema plus any partition column that is not one of its columns."""
    spec = STAR_TABLES[table]
    schema = T.StructType(list(spec.schema.fields))
    for column in spec.partition_by:
        if column not in schema.fieldNames():
            schema = schema.add(column, T.IntegerType())
    return schema


def _storage_frame(table: str, df: DataFrame) -> DataFrame:
    if "transfer_year" in STAR_TABLES[table].partition_by and "transfer_year" not in df.columns:
        df = df.withColumn("transfer_year", F.year("transfer_date"))
    return df.select(*storage_schema(table).fieldNames())


def read_star(spark: SparkSession, root: str, table: str, file_format: str) -> DataFrame:
    """One star table from the warehouse, with its declared schema, in any format."""
    df = read_as(spark, table_folder(root, table, file_format), file_format, storage_schema(table))
    return df.select(*STAR_TABLES[table].schema.fieldNames())


def write_star(df: DataFrame, root: str, table: str, formats=FORMATS) -> None:
    """Write one star table once as Parquet, then copy that to the other formats."""
    spark = df.sparkSession
    parts = STAR_TABLES[table].partition_by
    parquet = table_folder(root, table, "parquet")
    write_as(_storage_frame(table, df), parquet, "parquet", parts)
    stored = read_as(spark, parquet, "parquet", storage_schema(table))
    for file_format in formats:
        if file_format != "parquet":
            write_as(stored, table_folder(root, table, file_format), file_format, parts)


def store_star(df: DataFrame, table: str) -> DataFrame:
    """Write one star table to a new warehouse folder in every format and return it as stored."""
    root = work_dir(df.sparkSession, "warehouse")
    write_star(df, root, table)
    return read_star(df.sparkSession, root, table, "parquet")


def _count_row(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- build -----------------------------------------------------------------------------------

DIMENSIONS = ["club_dim", "competition_dim", "player_dim", "time_dim", "player_career_dim", "club_dim_enriched"]
CONCURRENT_WRITES = 4


def _write_all(built: dict[str, DataFrame], root: str, formats) -> None:
    """Write tables as concurrent Spark jobs: each table's Parquet copy first, then its other
    formats side by side. Independent jobs share the cluster instead of queueing one by one."""
    def write_one(name: str) -> None:
        df = built[name]
        spark = df.sparkSession
        parts = STAR_TABLES[name].partition_by
        parquet = table_folder(root, name, "parquet")
        write_as(_storage_frame(name, df), parquet, "parquet", parts)
        stored = read_as(spark, parquet, "parquet", storage_schema(name))
        others = [f for f in formats if f != "parquet"]
        with ThreadPoolExecutor(max_workers=max(1, len(others))) as pool:
            list(pool.map(lambda f: write_as(stored, table_folder(root, name, f), f, parts), others))

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write_one, list(built)))


def build_warehouse(
    raw: dict[str, DataFrame], root: str, tables: list[str] | None = None, formats=FORMATS
) -> DataFrame:
    """Build the star tables, dimensions before facts, each written in every format under
    ``root`` (replacing an earlier build). Returns (table_name, file_format, rows) counted from
    the written folders.

    All dimensions are written (concurrently) before any fact is started.
    """
    spark = next(iter(raw.values())).sparkSession
    wanted = tables or STAR_BUILD_ORDER
    dims = [t for t in wanted if t in DIMENSIONS]
    facts = [t for t in wanted if t not in DIMENSIONS]
    built: dict[str, DataFrame] = {}
    for group in (dims, facts):
        if group:
            tables_of_group = star_tables(raw, group)
            _write_all(tables_of_group, root, formats)
            built.update(tables_of_group)
    return _union([
        _count_row(read_star(spark, root, name, fmt), table_name=name, file_format=fmt)
        for name in STAR_BUILD_ORDER if name in built for fmt in formats
    ])


def multi_format_save(df: DataFrame, base_name: str, folder: str) -> DataFrame:
    """Write ``df`` as ``<base>_csv``, ``<base>_parquet`` and ``<base>_avro`` and check each copy.

    The frame is computed once (the Parquet write); the other two are written from it. Each copy
    is read back with the frame's schema and compared with the source as a multiset.
    Returns (file_format, rows, same).
    """
    spark = df.sparkSession
    base = f"{folder.rstrip('/')}/{base_name}"
    write_as(df, f"{base}_parquet", "parquet")
    stored = read_as(spark, f"{base}_parquet", "parquet", df.schema)
    for file_format in ("csv", "avro"):
        write_as(stored, f"{base}_{file_format}", file_format)
    rows = []
    for file_format in FORMATS:
        back = read_as(spark, f"{base}_{file_format}", file_format, df.schema)
        rows.append((file_format, back.count(), multiset_equal(df, back)))
    return spark.createDataFrame(rows, "file_format string, rows bigint, same boolean")


def load_star(spark: SparkSession, root: str, file_format: str, tables=CORE_STAR_TABLES) -> DataFrame:
    """Load the core star tables in one format: (table_name, loaded, rows).

    A missing table folder gives loaded = false and rows = 0; an unknown format is an error.
    """
    check_format(file_format)
    frames = []
    for name in tables:
        df = try_read_as(spark, table_folder(root, name, file_format), file_format, storage_schema(name))
        if df is None:
            frames.append(spark.createDataFrame([(name, False, 0)], "table_name string, loaded boolean, rows bigint"))
        else:
            frames.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("loaded"), "rows"
                )
            )
    return _union(frames)


# --- publish and verify ----------------------------------------------------------------------

def publish_tables(
    spark: SparkSession, local_root: str, warehouse_root: str, tables=STAR_BUILD_ORDER,
    formats=PUBLISHED_FORMATS,
) -> DataFrame:
    """Copy each star table's data files of each format from ``local_root`` to the warehouse.

    Files are chosen by extension (other files are ignored); a table without files of a format is
    reported as 'missing' with 0 rows and does not stop the rest. The copy is a distributed
    read-and-write, so it works between any two Hadoop file systems and replaces earlier copies.
    Returns (table_name, file_format, rows, status) with rows read at the destination.
    """
    frames = []
    for name in tables:
        for file_format in formats:
            source = table_folder(local_root, name, file_format)
            extension = FILE_EXTENSIONS[file_format]
            if not data_files(spark, source, extension):
                frames.append(spark.createDataFrame(
                    [(name, file_format, 0, "missing")],
                    "table_name string, file_format string, rows bigint, status string",
                ))
                continue
            schema = storage_schema(name)
            copied = read_as(spark, source, file_format, schema, glob_filter=f"*{extension}")
            target = table_folder(warehouse_root, name, file_format)
            write_as(copied, target, file_format, STAR_TABLES[name].partition_by)
            frames.append(
                _count_row(read_as(spark, target, file_format, schema),
                           table_name=name, file_format=file_format)
                .withColumn("status", F.lit("copied"))
            )
    return _union(frames)


def verify_publish(
    spark: SparkSession, built_root: str, warehouse_root: str, tables=STAR_BUILD_ORDER,
    formats=PUBLISHED_FORMATS,
) -> DataFrame:
    """Per star table and format: rows as built, rows published, and ok when they agree (> 0)."""
    frames = []
    for name in tables:
        source_rows = read_star(spark, built_root, name, "parquet").select(F.count(F.lit(1))).scalar()
        for file_format in formats:
            published = try_read_as(
                spark, table_folder(warehouse_root, name, file_format), file_format, storage_schema(name)
            )
            if published is None:
                published_rows = spark.createDataFrame([(0,)], "published_rows bigint")
            else:
                published_rows = published.agg(F.count(F.lit(1)).alias("published_rows"))
            frames.append(
                published_rows.select(
                    F.lit(name).alias("table_name"), F.lit(file_format).alias("file_format"),
                    source_rows.alias("source_rows"), "published_rows",
                ).withColumn(
                    "ok", (F.col("published_rows") == F.col("source_rows")) & (F.col("source_rows") > 0)
                )
            )
    return _union(frames)


# --- catalog ---------------------------------------------------------------------------------

def register_warehouse(spark: SparkSession, root: str, tables=STAR_BUILD_ORDER, formats=FORMATS) -> DataFrame:
    """Declare ``<table>_<format>`` over every star table folder and count each through the
    catalog: (catalog_table, file_format, rows). Declaring again replaces the declaration."""
    frames = []
    for name in tables:
        for file_format in formats:
            catalog_table = f"{name}_{file_format}"
            declare_table(
                spark, catalog_table, storage_schema(name), file_format,
                table_folder(root, name, file_format), STAR_TABLES[name].partition_by,
            )
            frames.append(
                spark.table(catalog_table).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(catalog_table).alias("catalog_table"),
                    F.lit(file_format).alias("file_format"), "rows",
                )
            )
    return _union(frames)


# --- CSV to Avro -----------------------------------------------------------------------------

_AVRO_SPARK_TYPES = {
    "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(),
    "double": T.DoubleType(), "string": T.StringType(),
}


def avro_schema_json(record: str, fields) -> str:
    return json.dumps({
        "type": "record",
        "name": record,
        "fields": [
            {"name": name, "type": avro_type} if required
            else {"name": name, "type": ["null", avro_type], "default": None}
            for name, avro_type, required in fields
        ],
    })


def to_record(df: DataFrame, record: str, fields) -> DataFrame:
    """Cast a star table to a declared record: dates as YYYY-MM-DD text, booleans as 0/1, NaN as
    NULL, money, ages, percentages and height narrowed to 32-bit float; Competition's missing
    country becomes empty text."""
    columns = []
    for name, avro_type, _ in fields:
        source_type = df.schema[name].dataType
        col = F.col(name)
        if isinstance(source_type, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col, F.lit(None).cast(source_type))
        if isinstance(source_type, T.DateType) and avro_type == "string":
            col = F.date_format(col, "yyyy-MM-dd")
        if record == "Competition" and name == "country_name":
            col = F.coalesce(col, F.lit(""))
        columns.append(col.cast(_AVRO_SPARK_TYPES[avro_type]).alias(name))
    return df.select(*columns)


def csv_to_avro(spark: SparkSession, csv_root: str, avro_root: str) -> DataFrame:
    """Convert the CSV copies of the five record tables to Avro under the declared records.

    A table that breaks its record (a NULL required field, say) is reported 'failed' with 0 rows
    and the others still convert. Returns (record, rows, status).
    """
    frames = []
    for record, table, fields in AVRO_RECORDS:
        target = f"{avro_root.rstrip('/')}/{record}"
        try:
            source = read_star(spark, csv_root, table, "csv")
            write_as(to_record(source, record, fields), target, "avro",
                     options={"avroSchema": avro_schema_json(record, fields)})
            written = spark.read.format(AVRO).load(target)
            frames.append(_count_row(written, record=record).withColumn("status", F.lit("converted")))
        except Exception:  # a failed table is reported and the rest still convert
            frames.append(spark.createDataFrame([(record, 0, "failed")], "record string, rows bigint, status string"))
    return _union(frames)


# --- format comparison -----------------------------------------------------------------------

COMPARISON_QUERIES = {
    "top_clubs_by_spending": lambda t: insights.top_clubs_by_spending(t["transfer_fact_detail"]),
    "top_clubs_by_count": lambda t: insights.top_clubs_by_count(t["transfer_fact_detail"], t["club_dim"]),
    "top_goal_scorers": lambda t: models.top_goal_scorers(t["player_career_dim"]),
    "top_transfers_by_fee": lambda t: models.top_transfers_by_fee(t["transfer_fact_merged"]),
}
COMPARISON_TABLES = ["transfer_fact_detail", "club_dim", "player_career_dim", "transfer_fact_merged"]


def format_comparison(spark: SparkSession, root: str, timings_path: str | None = None) -> DataFrame:
    """Run the four analytic queries on the warehouse in every format and compare the answers.

    Returns (file_format, query_name, result_rows, same_as_parquet). Timings, scan included, are
    measured with the ``noop`` sink and written separately to ``timings_path`` as JSON lines.
    The compared results are top-10 lists, so only those bounded rows reach the driver.
    """
    results, timings = {}, []
    for file_format in ("parquet", "csv", "avro"):
        tables = {name: read_star(spark, root, name, file_format) for name in COMPARISON_TABLES}
        for query, build in COMPARISON_QUERIES.items():
            df = build(tables)
            started = time.perf_counter()
            df.write.format("noop").mode("overwrite").save()
            timings.append((file_format, query, time.perf_counter() - started))
            results[(file_format, query)] = [tuple(r) for r in df.collect()]
    rows = [
        (fmt, query, len(found), found == results[("parquet", query)])
        for (fmt, query), found in results.items()
    ]
    if timings_path:
        spark.createDataFrame(timings, "file_format string, query_name string, seconds double") \
            .coalesce(1).write.mode("overwrite").json(timings_path)
    return spark.createDataFrame(
        rows, "file_format string, query_name string, result_rows bigint, same_as_parquet boolean"
    )


# --- runs over a data folder ------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, STAR_INPUTS)


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(_raw(spark, data_dir), work_dir(spark, "warehouse"))


def run_multi_format_save(spark: SparkSession, data_dir: str, table: str = "transfers") -> DataFrame:
    return multi_format_save(read_tables(spark, data_dir, [table])[table], table, work_dir(spark, "formats"))


def run_load_star(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    root = work_dir(spark, "warehouse")
    build_warehouse(_raw(spark, data_dir), root, CORE_STAR_TABLES, formats=(file_format,))
    return load_star(spark, root, file_format)


def run_register_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    build_warehouse(_raw(spark, data_dir), root)
    return register_warehouse(spark, root)


def run_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    build_warehouse(_raw(spark, data_dir), root, formats=PUBLISHED_FORMATS)
    return publish_tables(spark, root, work_dir(spark, "published"))


def run_verify_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root, published = work_dir(spark, "warehouse"), work_dir(spark, "published")
    build_warehouse(_raw(spark, data_dir), root, formats=PUBLISHED_FORMATS)
    publish_tables(spark, root, published).collect()
    return verify_publish(spark, root, published)


def run_csv_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    tables = [table for _, table, _ in AVRO_RECORDS]
    build_warehouse(_raw(spark, data_dir), root, tables, formats=("parquet", "csv"))
    return csv_to_avro(spark, root, work_dir(spark, "avro"))


def run_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    build_warehouse(_raw(spark, data_dir), root, COMPARISON_TABLES)
    return format_comparison(spark, root, f"{root}/_timings")
