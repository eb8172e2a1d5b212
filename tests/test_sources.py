import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.schemas import SUMMARY_SCHEMA
from cabmeter.session import new_work_dir
from cabmeter.sources import tables
from cabmeter.sources.tables import SchemaMismatch, _loosen_jdbc, check_schema, read_summary, read_trips


def test_missing_trip_column_is_an_error(spark, small_dir):
    folder = new_work_dir(spark, "test-drift")
    spark.read.parquet(f"{small_dir}/taxi_rides.parquet").drop("rate_type").write.parquet(folder)
    with pytest.raises(SchemaMismatch, match="missing column rate_type"):
        read_trips(spark, folder)


def test_mistyped_trip_column_is_an_error(spark, small_dir):
    folder = new_work_dir(spark, "test-drift")
    raw = spark.read.parquet(f"{small_dir}/taxi_rides.parquet")
    raw.withColumn("passenger_count", F.col("passenger_count").cast("string")).write.parquet(folder)
    with pytest.raises(SchemaMismatch, match="passenger_count"):
        read_trips(spark, folder)


@pytest.mark.parametrize("per_batch", [10_000, 2])
def test_every_file_of_a_folder_is_checked(spark, small_dir, monkeypatch, per_batch):
    monkeypatch.setattr(tables, "FOOTER_BATCH", per_batch)
    raw = spark.read.parquet(f"{small_dir}/taxi_rides.parquet")
    folder = new_work_dir(spark, "test-drift")
    for day in range(3):
        raw.limit(5).write.parquet(f"{folder}/day={day}")
    assert read_trips(spark, folder).count() == 15
    last = raw.limit(5).drop("rate_type") if per_batch == 2 else raw.limit(5).withColumn("rate_type", F.lit(1))
    last.write.parquet(f"{folder}/day=9")
    with pytest.raises(SchemaMismatch, match="day=9.*rate_type"):
        read_trips(spark, folder)


def test_missing_summary_reads_as_empty(spark):
    missing = new_work_dir(spark, "never-written")
    summary = read_summary(spark, missing)
    assert summary.count() == 0 and summary.schema == SUMMARY_SCHEMA


def test_database_number_types_are_accepted():
    expected = T.StructType.fromDDL("total_trips long, fare_amount string, trip_distance double, rate_type string")
    for ddl in ("total_trips int, fare_amount decimal(10,2), trip_distance float, rate_type string", "total_trips decimal(20,0), fare_amount double, trip_distance decimal(8,3), rate_type string"):
        check_schema(_loosen_jdbc(T.StructType.fromDDL(ddl), expected), expected, "table")
    with pytest.raises(SchemaMismatch, match="total_trips"):
        wrong = T.StructType.fromDDL("total_trips decimal(10,2), fare_amount string, trip_distance double, rate_type string")
        check_schema(_loosen_jdbc(wrong, expected), expected, "table")
