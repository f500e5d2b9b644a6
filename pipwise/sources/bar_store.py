"""A store of bars that several sources are added to in one step.

Every step writes its bars to a folder of its own and then enters that folder in a list of commits.
Readers see the folders on the list only, so a step that was lost halfway leaves nothing behind that
counts, and the next one starts from the last finished state. Bars in the store are never changed.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from pipwise.session import materialize

KEY = ["resolution", "symbol", "ts"]
SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()), StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()), StructField("source", StringType()),
    StructField("resolution", StringType()), StructField("step", StringType()),
])


class BarStore:
    """Bars by resolution, symbol and time in the folder ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._file(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def steps(self) -> list[str]:
        """Folders of the finished steps. A commit that was lost while it was written is empty and names none."""
        if not self._commits():
            return []
        return sorted(r.value for r in self.spark.read.text(f"{self.path}/commits").collect() if r.value)

    def _commits(self) -> int:
        commits = self._file(f"{self.path}/commits")
        return len(self._fs.listStatus(commits)) if self._fs.exists(commits) else 0

    def read(self) -> DataFrame:
        """All bars of the finished steps: ``resolution, symbol, ts, open, high, low, close, source``."""
        steps = self.steps()
        if not steps:
            return self.spark.createDataFrame([], SCHEMA).select(*KEY, "open", "high", "low", "close", "source")
        reader = self.spark.read.schema(SCHEMA).option("basePath", f"{self.path}/bars")
        return reader.parquet(*[f"{self.path}/bars/step={s}" for s in steps]).select(*KEY, "open", "high", "low", "close", "source")

    def _commit(self, number: int, step: str) -> bool:
        """Enter ``step`` as commit ``number``; False if another writer took that number, since only an absent file is created."""
        try:
            out = self._fs.create(self._file(f"{self.path}/commits/{number:08d}"), False)
        except Py4JJavaError as error:
            if "exists" in str(error.java_exception):
                return False
            raise
        out.writeBytes(step + "\n")
        out.close()
        return True

    def add(self, sources: list[tuple[str, DataFrame]]) -> DataFrame:
        """Add the bars (``resolution, symbol, ts, open..close``) of several named sources whose key the store lacks.

        Where sources share a key, the earlier one in the list wins. Returns the bars added. If another writer
        finishes first, the bars are compared with the store again.
        """
        prices = ["open", "high", "low", "close"]
        parts = [df.select(*KEY, F.lit(i).alias("rank"), *prices) for i, (_, df) in enumerate(sources)]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        # Numbers are hashed by key; a struct or a name among them would have to be sorted.
        first = union.groupBy(*KEY).agg(F.min("rank").alias("first"), *[F.min_by(c, "rank").alias(c) for c in prices])
        names = F.array(*[F.lit(name) for name, _ in sources])
        offered = materialize(first.select(*KEY, F.get(names, "first").alias("source"), *prices))
        while True:
            number = self._commits()
            # Without a commit there is nothing to compare with.
            new = offered.join(self.read().select(*KEY), KEY, "left_anti") if number else offered
            step = uuid.uuid4().hex
            path = f"{self.path}/bars/step={step}"
            new.write.partitionBy("resolution").parquet(path)
            added = self.spark.read.schema(StructType(SCHEMA.fields[:-1])).parquet(path).select(*KEY, "open", "high", "low", "close", "source")
            if added.isEmpty() or self._commit(number, step):
                return added
