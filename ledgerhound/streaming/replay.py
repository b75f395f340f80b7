"""Replay an archived feed through a streaming job to rebuild its tables or test new rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, pmod, spark_partition_id, xxhash64

from ledgerhound.distributed.files import HadoopFileSystem
from ledgerhound.distributed.partitions import get_shuffle_partitions
from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.streaming.job import StreamJob


def _assign_deliveries(
    df: DataFrame, order_by: Sequence[str], num_deliveries: int
) -> DataFrame:
    if not order_by:
        return df.withColumn(
            "delivery", pmod(xxhash64(*df.columns), lit(num_deliveries))
        )
    files_per_delivery = max(
        1, get_shuffle_partitions(df.sparkSession) // num_deliveries
    )
    partitioned_df = df.repartitionByRange(
        num_deliveries * files_per_delivery, *order_by
    )
    return partitioned_df.withColumn(
        "delivery", floor(spark_partition_id() / files_per_delivery)
    )


def replay(
    job: StreamJob, df: DataFrame, order_by: Sequence[str] = (), num_deliveries: int = 3
) -> DataFrame:
    """Replay rows through a new job in several deliveries and return its result.

    Deliveries are ordered by ``order_by``, if given. The job stops after each delivery and resumes
    from its checkpoint, as it would under a scheduler.
    """
    scratch_dir = new_scratch_path(job.spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    _assign_deliveries(df, order_by, num_deliveries).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    fs = HadoopFileSystem(job.spark, scratch_dir)
    fs.make_folder(input_dir)
    for delivery_id in range(num_deliveries):
        if fs.exists(delivery_dir := f"{staging_dir}/delivery={delivery_id}"):
            fs.move(delivery_dir, f"{input_dir}/{delivery_id}")
            job.catch_up(
                input_dir, files_per_batch=len(fs.names(f"{input_dir}/{delivery_id}"))
            )
    if not fs.names(input_dir):
        job.catch_up(input_dir)
    return job.result()
