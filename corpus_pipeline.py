"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps with the columns of documents
(doc_id, text, lang, source, n_chars); the last returns the packed pieces. `run` writes each stage's
result below spark.checkpoint.dir before the next one reads it.

A document is what its id, text, language and source say together: rows equal in all of these count once,
while different texts under one id, or without one, are documents of their own. Other columns are kept as they
are and may have any name. An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import mixing, packing, quality, secrets, simhash
from paddock.llm.frames import stored
from paddock.llm.queries import byte_bpe
from paddock.session import fresh_folder, table_path


#: Names of columns that stages add for a while, chosen so that no table has them.
ID, BLOB, SPANS, DOCUMENT = "id of the row", "digest of the text", "secret spans", "whole document"


def _row_id() -> Column:
    """A number from 0 on for a document by its id and contents."""
    return F.xxhash64("doc_id", "text", "lang", "source").bitwiseAND(F.lit(2**63 - 1))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge(spark, docs.withColumn(DOCUMENT, F.struct("*")), DOCUMENT).filter("kept").select(f"{DOCUMENT}.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id, and one row of it."""
    groups = simhash.near_duplicates(spark, docs.withColumn("doc_id", _row_id()), shingle=3, distance=2)
    keyed = docs.withColumn(ID, _row_id())
    rows = keyed.groupBy(ID).agg(F.min("doc_id").alias("own"), F.count(F.lit(1)).alias("n"))
    members = rows.join(groups.select(F.col("doc_id").alias(ID), F.col("component_id").alias("component")).distinct(), ID)
    members = stored(spark, members, "near-duplicates")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("own").isNull(), "own", ID))[ID].alias("first"))
    found = members.join(first, "component").select(ID, (F.col("first") != F.col(ID)).alias("is_copy"), "n").filter("is_copy or n > 1")
    found = stored(spark, found, "repeated-documents")
    single = keyed.join(found.select(ID), ID, "left_anti")
    several = keyed.join(found.filter("not is_copy").select(ID), ID, "left_semi").dropDuplicates([ID])
    return single.union(several).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. Only texts with secrets are moved to meet their spans."""
    found = secrets.scan(spark, docs, fresh_folder(spark, "secret-ledger")).filter(F.size("spans") > 0)
    found = found.select(F.col("blob").alias(BLOB), F.col("spans").alias(SPANS)).dropDuplicates([BLOB])
    found = stored(spark, found, "secret-spans")
    affected = stored(spark, found.select(F.xxhash64(BLOB).alias(ID)), "texts-with-secrets")
    keyed = docs.withColumn(BLOB, F.sha2(F.col("text").cast("binary"), 256)).withColumn(ID, F.xxhash64(BLOB))
    untouched = keyed.join(affected, ID, "left_anti").select(docs.columns)
    spanned = keyed.join(affected, ID, "left_semi").join(found, BLOB, "left")
    clean = untouched.union(spanned.withColumn("text", secrets.redacted(F.col("text"), F.col(SPANS))).select(docs.columns))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources in the weights 1, 2, 3, repeating; a document may be taken several times."""
    return mixing.mix_sources(spark, docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packing.pack_documents(spark, docs, byte_bpe(), size=1024, end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
