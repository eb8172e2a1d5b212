"""Reading the stored tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a
tables folder, or database tables read over JDBC.  Reads use explicit
schemas so a drifted source fails loudly instead of yielding NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.schemas import REQUEST_SCHEMA, STORED_TRIP_SCHEMA, SUMMARY_SCHEMA


# Parquet footers read at the same time, and files handed over at once.
FOOTER_THREADS, FOOTER_BATCH = 64, 10_000


class SchemaMismatch(ValueError):
    """A source lacks a required column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, source: str) -> None:
    """Fail when a required column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def distinct_schemas(spark: SparkSession, path: str) -> list[tuple[str, T.StructType]]:
    """The different schemas among all Parquet files below ``path``, each with a file that has it.

    Spark itself looks into one file only and reads a column that another file
    lacks as NULL.  Footers are read side by side, some thousand files at a
    time, and hold no row group details.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    conf = jvm.org.apache.hadoop.conf.Configuration(conf)
    conf.setInt("parquet.metadata.read.parallelism", FOOTER_THREADS)
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(conf).listFiles(root, True)
    found: dict[str, str] = {}
    batch = jvm.java.util.ArrayList()

    def read_footers(batch) -> None:
        for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, batch, True):
            text = footer.getParquetMetadata().getFileMetaData().getSchema().toString()
            found.setdefault(text, footer.getFile().toString())

    while files.hasNext():
        status = files.next()
        below = status.getPath().toString()[len(root.toString()):]
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            batch.add(status)
        if batch.size() == FOOTER_BATCH:
            read_footers(batch)
            batch = jvm.java.util.ArrayList()
    if batch.size():
        read_footers(batch)
    return [(file, spark.read.parquet(file).schema) for file in found.values()]


def read_parquet_checked(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Read Parquet with an explicit schema after checking that of every file."""
    for file, found in distinct_schemas(spark, path):
        check_schema(found, schema, file)
    return spark.read.schema(schema).parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip table, 20 columns, every stored row as it is."""
    return read_parquet_checked(spark, path, STORED_TRIP_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Trip requests still to be priced."""
    return read_parquet_checked(spark, path, REQUEST_SCHEMA)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A stored route summary; a missing one reads as empty (a first run)."""
    if not path_exists(spark, path):
        return empty_frame(spark, SUMMARY_SCHEMA)
    return read_parquet_checked(spark, path, SUMMARY_SCHEMA)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType,
    partition_column: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table, split into ``num_partitions`` ranges of
    ``partition_column`` so that every executor reads a share.

    Without explicit ``bounds`` the range is taken from the table with one
    ``min``/``max`` query that the database answers from its index.
    """
    options = dict(properties)
    options["fetchsize"] = str(fetch_size)
    reader = spark.read.options(**options)
    if partition_column and num_partitions > 1:
        # The column's name as the database reports it, quoted, so the bounds
        # query works whatever case the table was created with.
        stored = next(
            c for c in reader.jdbc(url, table).columns if c.lower() == partition_column.lower()
        )
        if bounds is None:
            quoted = '"' + stored.replace('"', '""') + '"'
            query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds"
            row = reader.jdbc(url, query).first()
            bounds = (row[0], row[1])
        lo, hi = bounds
        if lo is None:
            frame = reader.jdbc(url, table)
        else:
            frame = reader.jdbc(
                url,
                table,
                column=stored,
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=num_partitions,
            )
    else:
        frame = reader.jdbc(url, table)
    renamed = frame.toDF(*[c.lower() for c in frame.columns])
    check_schema(_loosen_jdbc(renamed.schema, schema), schema, f"{url} {table}")
    return renamed.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def _loosen_jdbc(found: T.StructType, expected: T.StructType) -> T.StructType:
    """Databases report numbers by their own types: accept any integer width
    for an integer, and any number for a double or for text (fares)."""
    wanted = {f.name: f.dataType for f in expected.fields}

    def accepted(have: T.DataType, want: T.DataType | None) -> bool:
        if isinstance(want, T.IntegralType):
            return isinstance(have, T.IntegralType) or isinstance(have, T.DecimalType) and have.scale == 0
        return isinstance(want, (T.DoubleType, T.StringType)) and isinstance(have, T.NumericType)

    return T.StructType([
        T.StructField(f.name, wanted[f.name] if accepted(f.dataType, wanted.get(f.name)) else f.dataType)
        for f in found.fields
    ])


def read_trips_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The trip table over JDBC, read in parallel by ``trip_id`` range."""
    return read_jdbc_table(
        spark,
        url,
        table,
        properties,
        STORED_TRIP_SCHEMA,
        partition_column="trip_id",
        num_partitions=num_partitions,
        bounds=bounds,
    )


def write_jdbc_snapshot(
    frame: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000
) -> None:
    """Replace a database table's rows with ``frame`` (truncate, then insert)."""
    (
        frame.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
