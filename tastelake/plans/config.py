"""Session settings sized to the input, for running the jobs on a cluster.

The jobs themselves never change session settings; a deployment applies these
(for example through ``spark-submit --conf``) before the session starts.
"""

from __future__ import annotations

import math

MB = 1 << 20


def scale_conf(input_bytes: int, total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of raw or lake data on ``total_cores`` cores.

    * Scan splits of ``target_partition_mb`` keep each task's input bounded.
    * The initial shuffle width gives about one ``target_partition_mb`` block per
      reducer for the largest stage, rounded up to a multiple of the core count; adaptive
      execution then coalesces small partitions and splits skewed ones (a business or
      user holding a large share of rows).
    * Broadcasts stay behind the measured-size threshold; nothing is broadcast by size
      guess alone.
    * Streams keep state in RocksDB so large de-duplication and version state spills to
      local disk instead of executor heap.
    """
    blocks = max(1, math.ceil(input_bytes / (target_partition_mb * MB)))
    shuffle = max(total_cores, math.ceil(blocks / total_cores) * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.files.maxPartitionBytes": str(target_partition_mb * MB),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.ansi.enabled": "true",
    }
