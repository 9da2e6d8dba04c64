"""Documents spread over shard files by jump consistent hashing.

The key and the number of shards alone decide where a document goes: the key's
hash seeds a generator whose draws jump from one shard count at which the document
would move to the next, so no ring or lookup table exists.  When a shard is
appended, a document either stays or moves into the new shard.

:func:`write_shards` stores the documents, one folder per shard, in files of the
cluster's advisory size.  A document's slot is its place in the stored shard: the
row's position in its file plus the rows of the files before it, so numbering needs
no sort and no task ever holds a shard.

Defined results for odd input: rows with a null key share one shard; repeated rows
are stored as often as they occur, in one shard and in slots of their own; an empty
table gives an empty result; columns named shard or slot are replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SHARDS = 24


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        landing = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        stays = landing < shards
        moving = moving[stays]
        shard[moving] = landing[stays]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """The shard of a key of any type, given the number of shards."""
    @F.pandas_udf(IntegerType())
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Store ``docs`` in ``shards`` folders under ``path`` and return them read back with shard and slot.

    Spark splits the shuffle of a large shard over several tasks and files, and joins small
    ones.  A table ``files`` beside the ``rows`` says how many rows of the shard precede each file.
    """
    spark = docs.sparkSession
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(f"{path}/rows")
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    (stored_rows(spark, path, placed.schema).groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_rows"))
     .select("shard", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
     .write.parquet(f"{path}/files"))
    return read_shards(spark, path, placed.schema)


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    fields = [f for f in schema.fields if f.name != "shard"]
    stored = spark.read.schema(StructType([*fields, StructField("shard", IntegerType())])).parquet(f"{path}/rows")
    place = stored.metadataColumn("_metadata")
    return stored.withColumns({"_file": place["file_name"], "_row": place["row_index"]})


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored documents with ``shard`` and ``slot``, their place in the shard from 0."""
    files = spark.read.schema("shard int, _file string, _before long").parquet(f"{path}/files")
    return (stored_rows(spark, path, schema).join(files, ["shard", "_file"])
            .withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before"))
