"""Scans for secrets that look at every distinct text once per rule version.

Texts are addressed by their SHA-256. A ledger in Parquet holds, for each text ever seen, the rule versions
that have scanned it and the spans they found. A scan looks only at pairs of text and rule version that the ledger
lacks, adds them to it, and joins the findings back to every document that has the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import stored


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: `least` is the length from which on `group` of a match counts."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    # The whole key up to its last line, or to the next key where that is missing; only the first line without either.
    Rule(
        "private_key", 3,
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?:(?!-----(?:BEGIN|END) [A-Z ]{0,40}PRIVATE KEY-----)[A-Za-z0-9+/=\\\s:,-])*+"
        r"(?:-----END [A-Z ]{0,40}PRIVATE KEY-----|(?=-----BEGIN )))?",
    ),
    Rule("code_host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"
LEDGER = f"blob string, scanned array<string>, spans {SPANS}"


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's leftmost, non-overlapping matches, counted in code points; the end is exclusive."""
    pattern = F.lit(rule.pattern)
    # Between the matches lie the pieces into which they split the text.
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap).cast("long")).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m).cast("long")).alias("n"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + step["n"]).alias("end"), F.lit(rule.name).alias("kind"))
        found = F.when(step["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct((start + F.coalesce(step["n"], F.lit(0))).alias("at"), found.cast(SPANS).alias("found"))

    all_found = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), all_found).otherwise(none)


def scan(spark: SparkSession, docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every document (doc_id, text; other columns are ignored), adding to the ledger folder.

    Returns doc_id, blob (the text's SHA-256) and spans sorted by start, one row for each row of docs. A missing text
    counts as empty and has no spans; rows without a doc_id or with a repeated one keep a row each. Findings of other
    rule versions stay in the ledger but are not returned.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    paths = stored(spark, texts.select("doc_id", "blob"), "document-blobs")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)  # so that a new ledger can be read
    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
    names = F.array(*[F.lit(rule.name) for rule in rules])
    unseen = (
        paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left")
        .withColumn("todo", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))).filter(F.size("todo") > 0)
        .select("blob", F.col("doc_id").alias("of"), "todo")
    )
    # One document stands for each unseen text.
    to_scan = texts.join(unseen.withColumnRenamed("blob", "same"), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("blob") == F.col("same")))
    found = F.concat(*[
        F.when(F.array_contains("todo", rule.name), spans_of(F.col("text"), rule, rank)).otherwise(F.array().cast(SPANS))
        for rank, rule in enumerate(rules)
    ])
    to_scan.select("blob", F.col("todo").alias("scanned"), found.alias("spans")).write.mode("append").parquet(ledger)

    findings = (
        spark.read.schema(LEDGER).parquet(ledger).filter(F.size("spans") > 0).filter(F.arrays_overlap("scanned", names))
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )
    current = F.filter(F.coalesce("spans", F.array().cast(SPANS)), lambda s: F.array_contains(names, s["kind"]))
    plain = F.transform(current, lambda s: s.withField("kind", F.substring_index(s["kind"], "/", 1)))
    return paths.join(findings, "blob", "left").select("doc_id", "blob", plain.alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with each run of overlapping spans replaced by a mark."""

    def put(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["done"], between, F.lit(mark))).otherwise(state["done"]).alias("done"),
        )

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done")), put, rest)).otherwise(text)
