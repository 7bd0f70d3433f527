"""Session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for "
                           "checkpoints and job outputs")
    sc.setCheckpointDir(conf)
    return conf


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_dir(spark)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs that must outlive a task: the checkpoint
    folder, under ``ehrspark-exports``."""
    conf = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return conf.rstrip("/") + "/ehrspark-exports"


def recommended_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20
                     ) -> dict[str, str]:
    """Session settings for a job reading ``input_bytes`` on ``cores`` cores.

    Shuffle partitions follow the data (about ``target_partition_bytes`` of
    input per partition, at least two waves of the cores) so that partitions
    fit in executor memory without spilling; adaptive execution then merges
    small partitions and splits skewed ones, such as the single long stay
    that holds a tenth of all notes.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.parquet.filterPushdown": "true",
    }
