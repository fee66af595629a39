"""Work tables of whole records: shuffled once, in tasks of bounded size."""

from pyspark.sql import functions as F

from contrail.session import fresh_dir, shared_table, small_tasks


def test_a_work_table_is_computed_once(spark):
    path, seen = fresh_dir(spark, "numbers"), spark.sparkContext.accumulator(0)
    spark.range(0, 1000, 1, 16).write.parquet(path)
    source = spark.read.parquet(path)

    @F.udf("long")
    def noted(number):
        seen.add(1)
        return number % 10

    found = shared_table(spark, "last-digits", source, lambda: source.groupBy(noted("id").alias("digit")).count())
    assert {tuple(r) for r in found.collect()} == {(digit, 100) for digit in range(10)}
    assert seen.value == 1000


def test_tasks_grow_in_number_not_in_size(spark):
    scans, shuffles = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = spark.conf.get(scans), spark.conf.get(shuffles)
    with small_tasks(spark, 10_000_000):
        assert (spark.conf.get(scans), spark.conf.get(shuffles)) == (str(16 << 20), "40")
    with small_tasks(spark, 10):
        assert spark.conf.get(shuffles) == before[1]
    assert (spark.conf.get(scans), spark.conf.get(shuffles)) == before


def test_merged_parts_stay_small(spark):
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(merged)
    with small_tasks(spark, 10):
        assert spark.conf.get(merged) == str(16 << 20)
    assert spark.conf.get(merged) == before
