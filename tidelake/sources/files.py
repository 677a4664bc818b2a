"""Readers and writers for landing files and lake tables.

Everything lands as Parquet except where a consumer needs delimited text. Readers stay lazy:
filters and projections applied afterwards reach the scan (``PushedFilters``, ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.session import run_folder


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a source root by name."""
    return spark.read.parquet(table_path(root, name))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, types inferred from the values (one extra pass over the file)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def string_schema(columns: Iterable[str]) -> T.StructType:
    """All-nullable-string schema: bronze keeps every value exactly as written."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_strings(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """A CSV read with every column as text and no cleaning. Columns bind by position."""
    return spark.read.schema(string_schema(columns)).csv(path, header=True)


def read_csv_glob(spark: SparkSession, pattern: str, columns: Iterable[str]) -> DataFrame:
    """All daily files matching a glob in one scan, keeping the name of the file each line came from."""
    # Spark gives names URL-encoded, but with a plus sign as it is.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return (spark.read.schema(string_schema(columns)).option("escape", '"').csv(pattern, header=True)
            .withColumn("source_file", name))


def add_lineage(df: DataFrame, run_ts: str, source_file: Column | str | None = None) -> DataFrame:
    """Stamp rows with the run's timestamp and keep (or set) the source file; every row is kept."""
    out = df.withColumn("ingested_at", F.lit(run_ts).cast("timestamp_ntz"))
    if source_file is not None:
        src = F.lit(source_file) if isinstance(source_file, str) else source_file
        out = out.withColumn("source_file", src)
    return out


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a new Parquet folder (it must not exist yet) and return it as later stages scan it."""
    writer = df.write.mode("errorifexists")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_ingest_batch(spark: SparkSession, root: str, table: str, run_date: str,
                      partition: str = "run_date") -> DataFrame:
    """The dated folder of a run (every run id under it); the partition filter prunes the rest."""
    return (spark.read.option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")
            .where(F.col(partition) == F.lit(run_date).cast("date")))


def publish(df: DataFrame, table_root: str) -> DataFrame:
    """Replace a table's rows and schema without deleting anything.

    The rows go to a new folder ``state-<time>-<id>`` under the table root, and one row naming
    it is appended to ``_published``; readers take the newest entry. Earlier states stay on
    storage, and a failed write leaves the current state untouched.
    """
    path = write_state(df, table_root)
    publish_state(df.sparkSession, table_root, path)
    return df.sparkSession.read.parquet(path)


def write_state(df: DataFrame, table_root: str) -> str:
    """Write a table's next rows to a folder of their own, unseen by readers; returns the folder."""
    path = _new_state(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


def _new_state(table_root: str) -> str:
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    return f"{table_root.rstrip('/')}/state-{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_state(spark: SparkSession, table_root: str, path: str, buckets: int | None = None) -> None:
    """Make a written state the one that readers see."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    (spark.createDataFrame([(path, now, buckets)], "path string, published_at timestamp_ntz, buckets int")
     .coalesce(1).write.mode("append").parquet(f"{table_root.rstrip('/')}/_published"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist. Any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write rows that must not be computed twice to the shared work folder, and read them back."""
    path = run_folder(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_state(spark: SparkSession, table_root: str) -> Row | None:
    """The newest published state of a table (path, published_at, buckets), or None if nothing was published."""
    log = read_if_present(spark, f"{table_root.rstrip('/')}/_published")
    if log is None:  # no publication log yet: the table does not exist
        return None
    return log.orderBy(F.col("published_at").desc(), F.col("path").desc()).first()  # one row


def current_path(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest published state of a table, or None if nothing was published."""
    state = current_state(spark, table_root)
    return state["path"] if state else None


def read_published(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = current_path(spark, table_root)
    return spark.read.parquet(path) if path else None


def publish_buckets(df: DataFrame, table_root: str, key: str, buckets: int) -> DataFrame:
    """Replace a table's rows by files in hash buckets of a key; joins on it then need no shuffle.

    Works like ``publish``, and a plain read of the state's folder finds the same rows.
    """
    spark = df.sparkSession
    path = _new_state(table_root)
    (df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key).option("path", path)
     .saveAsTable(_bucket_table(path)))
    publish_state(spark, table_root, path, buckets)
    return spark.table(_bucket_table(path))


def read_buckets(spark: SparkSession, table_root: str, key: str) -> tuple[DataFrame | None, int]:
    """The newest state that ``publish_buckets`` wrote and its number of buckets, or (None, 0).

    Only the catalog tells Spark of buckets, so a session that has not met the state registers it.
    """
    state = current_state(spark, table_root)
    if state is None:
        return None, 0
    name = _bucket_table(state["path"])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(state["path"]).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{state['path']}' "
                  f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {state['buckets']} BUCKETS")
    return spark.table(name), state["buckets"]


def _bucket_table(path: str) -> str:
    """A state's name in the catalog; the state's folder has a name of its own in every run."""
    return path.rsplit("/", 1)[-1].replace("-", "_")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table's rows and schema (see ``publish``); read it back from storage."""
    return publish(df, path)


def replace_named_table(df: DataFrame, name: str, table_root: str) -> DataFrame:
    """Publish new rows under ``table_root`` and point the catalog table ``name`` at them.

    The table is external, so re-pointing it drops only catalog metadata, never data files; a
    managed table of that name is refused rather than dropped.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").first()
        if kind is not None and kind["data_type"].upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table; it would be deleted by a replace")
    publish(df, table_root)
    path = current_path(spark, table_root)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def ensure_named_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Create an empty catalog table when missing; an existing one is left as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(name)
    return spark.table(name)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with a schema when missing; leave an existing one alone."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def copy_csv(df: DataFrame, dst: str) -> None:
    """Write delimited text: header, comma, backslash escape, every value quoted."""
    (df.write.mode("errorifexists")
       .option("header", True).option("quoteAll", True).option("escape", "\\")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(dst))


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read text written by ``copy_csv`` back with every column as a string."""
    return (spark.read.option("header", True).option("escape", "\\").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))


def list_landing_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The files of a landing folder as a table (path, name, size, modified), without content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
            .select(F.col("path"),
                    F.element_at(F.split("path", "/"), -1).alias("name"),
                    F.col("length").alias("size"),
                    F.col("modificationTime").alias("modified")))


def copy_datasets(datasets: Mapping[str, DataFrame], dst_root: str, fmt: str = "csv") -> dict[str, str]:
    """Land each dataset in its own folder under the same name; schemas may differ.

    Each dataset is one distributed read and write; nothing passes through the driver.
    """
    written: dict[str, str] = {}
    for name, df in datasets.items():
        path = f"{dst_root.rstrip('/')}/{name}"
        if fmt == "csv":
            copy_csv(df, path)
        else:
            df.write.mode("errorifexists").format(fmt).save(path)
        written[name] = path
    return written


def extract_jdbc(spark: SparkSession, url: str, table: str, split_col: str | None = None,
                 lower: int | None = None, upper: int | None = None, partitions: int = 8,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """Copy a relational table, split into parallel range reads on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_col is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", split_col).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Expose DataFrames as temporary views under their names and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
