"""Row keys of tables stored in one file or in a folder per year."""

from pyspark.sql import functions as F

from contrail.plans.model import row_key
from contrail.session import read_table


def test_every_row_of_a_partitioned_table_has_its_own_key(spark, sf0001, tmp_path):
    whole = read_table(spark, sf0001, "flight_rows")
    (whole.withColumn("part", F.pmod(F.xxhash64(*whole.columns), F.lit(3))).repartition(3, "part").drop("part")
     .write.partitionBy("Year").parquet(str(tmp_path / "flight_rows.parquet")))
    for source in (whole, read_table(spark, str(tmp_path), "flight_rows")):
        keys = source.select(row_key(source, "flight_rows.parquet").alias("key"))
        assert keys.distinct().count() == keys.count() == whole.count()
