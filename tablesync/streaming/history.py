"""Every version of every row, kept from a change stream.

The stream is appended to a table as it comes (Spark's file sink writes each batch exactly once, and its
checkpoint lets a restart continue). The order of versions is worked out when the history is read, so
late versions take their place and replays add nothing, however the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.ranking import running_max_before


def append_versions(changes: DataFrame, folder: str, checkpoint: str) -> None:
    """Append all rows that the stream holds now to the table of versions, and stop."""
    (changes.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start().awaitTermination())


def version_history(versions: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """One row per distinct version of a key, with ``next_version`` and ``state``.

    The rows with ``version <= V`` and ``next_version`` above V or NULL are the table as it stood at V.
    ``state`` is 'superseded' where a newer version exists, else 'current' or, for keys that ``source`` no
    longer holds, 'deleted'. Only keys and versions are ordered, over several tasks even for one key.
    """
    # Flipped bits reverse the order: the largest value before a row is its next version.
    flipped = versions.select(key, F.bitwise_not(version).alias("_flipped")).distinct()
    order = running_max_before(flipped, ["_flipped"], "_flipped", [key]).select(
        key, F.bitwise_not("_flipped").alias(version), F.bitwise_not("_before").alias("next_version"))
    held = source.select(key).distinct().withColumn("_held", F.lit(True))
    state = (F.when(F.col("next_version").isNotNull(), "superseded")
              .when(F.col("_held"), "current").otherwise("deleted"))
    order = order.join(held, key, "left").select(key, version, "next_version", state.alias("state"))
    return order.join(versions.dropDuplicates([key, version]), [key, version])
