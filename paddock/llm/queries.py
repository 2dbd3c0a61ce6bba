"""Corpus jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a digest per row.

The tokenizer files are those in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import minhash, mixing, packing, phrases, quality, repeats, secrets, simhash, token_files, toxicity, warc, web_text
from paddock.llm.frames import key_range, stored
from paddock.session import fresh_folder, table_path


def byte_bpe() -> str:
    """Path of the byte-level BPE tokenizer that the token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    docs = _read(spark, tables_dir, "documents")
    columns = ["doc_id", "source", mixing.n_words(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row")]
    sizes = stored(spark, docs.select(*columns), "document-words")
    mixed = mixing.mix_sources(spark, sizes, size="size", keep_unused=True)
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0))
    return mixed.groupBy("row", "doc_id", "size", "source_size", "target").agg(taken.alias("taken")).drop("row")


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what each document holds there."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, tables_dir, "documents"), path, byte_bpe(), end_id=0)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", _n_ids().alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 1024 tokens."""
    packed = packing.pack_documents(spark, _read(spark, tables_dir, "documents"), byte_bpe(), size=1024, end_id=2)
    return packed.select(
        "doc_id", "piece", "start", _n_ids().alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def _n_ids():
    return (F.octet_length("ids") / 4).cast("long")


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how alike these and neighbouring documents are.

    A document's edited text has its last half replaced by the start of the next document's text, the last one's by the
    first's. Missing texts count as empty. Documents without an id come first; those that share one follow each other
    in any order. No documents give no rows.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("range", key_range(spark, docs, "doc_id")).withColumn("guest", F.lit(False))
    # The first document of each range is also a guest at the end of the range before it: few rows, one for each range.
    firsts = [tuple(row) for row in docs.groupBy("range").agg(F.min(F.struct("doc_id"))["doc_id"]).orderBy("range").collect()]
    hosts = [(first, own) for (own, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1], strict=True)]
    guests = spark.createDataFrame(hosts, "first long, range int")
    firsts = docs.select("doc_id", "text").join(guests.select("first"), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["doc_id"])
    guests = firsts.join(guests, F.col("doc_id").eqNullSafe(F.col("first"))).drop("first")
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id")
    rows = docs.unionByName(guests.withColumn("guest", F.lit(True))).withColumn("next", F.lead("text").over(in_order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    prints = rows.select(
        "doc_id", "range", "guest", F.length("text").cast("long").alias("n_chars"), minhash.fingerprint(F.col("text")).alias("own"),
        F.when(~F.col("guest"), edited).alias("edited"),
    ).select(
        "doc_id", "range", "guest", "n_chars", "own", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.when(~F.col("guest"), minhash.fingerprint(F.col("edited"))).alias("changed"),
    ).withColumn("next", F.lead("own").over(in_order))
    return prints.filter(~F.col("guest")).select(
        "doc_id", "n_chars", "edited_sha256", minhash.as_text(F.col("own")).alias("fingerprint"),
        minhash.as_text(F.col("changed")).alias("edited_fingerprint"),
        minhash.likeness(F.col("own"), F.col("changed")).alias("near_edited"), minhash.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages as WARC archives, read these back, check the payloads and describe each page's record."""
    path = fresh_folder(spark, "web-archives")
    warc.write_warc(_read(spark, tables_dir, "pages"), path)
    return warc.checked(warc.read_warc(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents and which of them the quality rules keep."""
    return quality.judge(spark, _read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they link up to."""
    return simhash.near_duplicates(spark, _read(spark, tables_dir, "documents"), shingle=3, distance=2)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets lie in all documents, with counts of the basic kinds."""
    found = secrets.scan(spark, _read(spark, tables_dir, "documents"), fresh_folder(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = web_text.main_text(spark, _read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by a checksum of their ids, is held out from training."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    chain = toxicity.fit(docs, _read(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes that start earlier in the corpus."""
    kept = repeats.remove_repeats(spark, _read(spark, tables_dir, "documents"))
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return phrases.collocations(spark, _read(spark, tables_dir, "documents"))
