"""Reading input tables and keeping the intermediate tables of one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import run_dir

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one run, written to the cluster's shared folder.

    A written table cuts the lineage: a lost executor costs a re-read, not a
    rerun of everything before it.  ``drop`` removes a table of this run once
    nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = run_dir(spark, job)
        self.written: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{name}"
        df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.base}/{name}"
            if path in self.written:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
                self.written.remove(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def bounded_sample(df: DataFrame, key: str, rows: int, salt: int) -> DataFrame:
    """About ``rows`` rows, chosen by the hash of ``key``; all rows when there are fewer.

    The share to keep follows from a count, so the size stays bounded however
    large the input is, and reruns choose the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(buckets)) < int(rows / total * buckets))
