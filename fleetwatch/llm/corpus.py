"""What the corpus operators share: reading tables, intermediate tables and text normalisation."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.session import checkpoint_root

#: Characters that a Python task handles at once; a longer text is still handled whole.
PIECE = 1 << 21
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` in the folder or store ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is. Text without characters
    beyond ASCII takes the much faster built-in function, which then does the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def pieces(texts: list[str], most: int = PIECE) -> Iterator[list[str]]:
    """``texts`` in successive lists of about ``most`` characters."""
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t) + 1
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some
