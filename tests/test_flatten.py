"""How lines are dealt to tasks before they are validated."""
from pyspark.sql import functions as F

from tessera.operators.flatten import spread


def test_lines_of_one_row_group_are_dealt_to_all_cores(spark, tmp_path):
    path, setting = str(tmp_path / "lines"), "spark.sql.files.maxPartitionBytes"
    lines = spark.range(4000).select(F.lit("MimicPatient.ndjson.gz").alias("source_file"), F.col("id").alias("line_number"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("content"))
    lines.coalesce(1).write.parquet(path)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16k")
    try:
        read = spark.read.parquet(path)
        assert read.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert read.select(F.spark_partition_id()).distinct().count() == 1
        sizes = [r["count"] for r in spread(read).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(sizes) == 4000
    assert max(sizes) < 4000 / spark.sparkContext.defaultParallelism
