"""Token totals by source, language and tokenizer version, kept by deltas.

A batch of changes is a set of signed counts: a new document adds its tokens, a
deleted one takes them away, a revised one does both.  Totals are additive, so
a batch is summed before it is stored and no document is ever counted again.
A batch has an id and counts once, however often it is committed.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.byte_bpe import default_ranks, encode_documents

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, rank_path: str | None = None, *, text_col: str = "text") -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (name of the rank file) and
    ``tokens`` of each document; NULL texts have none."""
    path = rank_path or default_ranks()
    keyed = docs.select(F.struct("source", "lang").alias("labels"), F.col(text_col).alias("text"))
    return encode_documents(keyed, path, id_col="labels").select(
        "labels.source", "labels.lang", F.lit(os.path.basename(path)).alias("tokenizer"), (F.octet_length("ids") / 4).cast("long").alias("tokens"))


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes to the totals from documents counted by ``count_tokens``.  A
    revised document is in both: its old count removed, its new one added."""
    parts = [df.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for df, sign in ((added, 1), (removed, -1)) if df is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class TokenRollup:
    """Committed batches in ``folder``, which all executors share.

    Each attempt to commit writes a folder of its own, and the first complete
    one of a batch is the one that counts; nothing is replaced or deleted.
    One process commits at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _complete(self) -> dict[str, str]:
        """For each committed batch the folder that counts."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch-*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        done: dict[str, tuple] = {}
        for status in found or []:
            attempt = status.getPath().getParent()
            entry = (status.getModificationTime(), attempt.toString())
            batch = attempt.getParent().getName()
            done[batch] = min(done.get(batch, entry), entry)
        return {batch: path for batch, (_, path) in done.items()}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if it was committed before."""
        name = "batch-" + quote(batch_id, safe="")
        if name in self._complete():
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        sums.coalesce(1).write.parquet(f"{self.folder}/{name}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer that has
        documents left; NULL is a source or language of its own."""
        paths = list(self._complete().values())
        deltas = self.spark.read.schema(TOTALS).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS)
        return deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
