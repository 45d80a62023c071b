"""Full-text term statistics: documents per language and term after a per-language stoplist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.sources.tables import read_table

TERM_PATTERN = r"[\p{L}\p{N}]+"


def term_document_counts(docs: DataFrame, stoplist: dict[str, list[str]] | None = None,
                         text: str = "text", lang: str = "lang") -> DataFrame:
    """Per language and term, the number of documents containing it.

    Terms are maximal runs of Unicode letters or digits, lower-cased; a document counts once per
    term. Terms on the stoplist of the document's language are dropped. Counting is a partial
    aggregate, so very common terms are combined map-side before the shuffle.
    """
    terms = docs.select(F.col(lang).alias("lang"),
                        F.explode(F.array_distinct(F.transform(
                            F.regexp_extract_all(F.col(text), F.lit(TERM_PATTERN), 0), F.lower))).alias("term"))
    if stoplist:
        spark = docs.sparkSession
        rows = [(k, w.lower()) for k, words in stoplist.items() for w in words]
        stop = spark.createDataFrame(rows, T.StructType([T.StructField("lang", T.StringType()),
                                                         T.StructField("term", T.StringType())]))
        terms = terms.join(stop, ["lang", "term"], "left_anti")
    return terms.groupBy("lang", "term").agg(F.count("*").alias("doc_count"))


def run_term_document_counts(spark: SparkSession, tables: str) -> DataFrame:
    return term_document_counts(read_table(spark, tables, "documents"))
