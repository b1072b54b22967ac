"""Secret scanning with an incremental ledger of blobs.

A text is addressed by the SHA-256 of its bytes.  The ledger, a folder on
shared storage, records which rule versions have scanned which blobs and what
they found.  A run scans only the pairs of blob and rule version that the
ledger lacks, each blob once however many documents hold it, and joins the
findings back to every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.spans import FINDINGS
from candlewick.llm.staging import Staging


@dataclass(frozen=True)
class Rule:
    """Findings are the pattern's matches, from the left and without overlap, whose ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that all blobs are scanned anew.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    # Both classes are matched greedily, so the least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

_BLOBS = "blob string, rule string"
_FOUND = "blob string, rule string, start long, stop long"


def secret_findings(
    docs: DataFrame,
    ledger: str,
    rules: tuple[Rule, ...] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``blob`` and ``findings`` (see ``candlewick.llm.spans``).

    ``ledger`` is a folder that later runs share; it is made when missing.
    A null text counts as empty.  Repeated rows get equal answers, as often as
    they occur.  A run that breaks off leaves at worst findings that the next
    one finds again; they count once.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "secret-scan")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    paths = staging.keep(texts.select("id", "blob"), "paths")

    seen = _stored(spark, f"{ledger}/blobs", _BLOBS).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    every = F.array(*(F.lit(r.key) for r in rules))
    unseen = paths.groupBy("blob").agg(F.min("id").alias("carrier")).join(seen, "blob", "left")
    unseen = unseen.select(
        F.col("blob").alias("wanted"), "carrier", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("due")
    )
    unseen = staging.keep(unseen.where(F.size("due") > 0), "unseen")
    # One document stands for all copies of a blob.
    due = texts.join(unseen, (texts.blob == unseen.wanted) & texts.id.eqNullSafe(unseen.carrier))
    hits = due.select("blob", "due", F.concat(*(_hits(rule) for rule in rules)).alias("hits"))
    hits = staging.keep(hits.where(F.size("hits") > 0), "hits")

    each = hits.select("blob", F.posexplode("hits").alias("place", "hit")).select("blob", "place", "hit.*").distinct()
    so_far = Window.partitionBy("blob", "rule").orderBy("place")
    each = each.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far))
    found = each.where("valid").select("blob", "rule", (F.col("stop") - F.col("size")).alias("start"), "stop")
    found.write.mode("append").parquet(f"{ledger}/findings")
    unseen.select(F.col("wanted").alias("blob"), F.explode("due").alias("rule")).write.mode("append").parquet(f"{ledger}/blobs")

    ranks = spark.createDataFrame([(r.key, i, r.kind) for i, r in enumerate(rules)], "rule string, rank int, kind string")
    known = _stored(spark, f"{ledger}/findings", _FOUND).distinct().join(F.broadcast(ranks), "rule")
    known = known.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "rank", "kind"))).alias("found"))
    return paths.join(staging.keep(known, "known"), "blob", "left").select(
        F.col("id").alias(id_column), "blob", F.coalesce("found", F.array().cast(FINDINGS)).alias("findings")
    )


def _hits(rule: Rule) -> Column:
    """All matches of a rule that is due: the characters between them, their length, and whether they count."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.split("text", rule.pattern, -1)
    hits = F.zip_with(
        matches,
        F.slice(gaps, F.lit(1), F.size(matches)),
        lambda match, gap: F.struct(
            F.lit(rule.key).alias("rule"),
            F.length(gap).cast("long").alias("gap"),
            F.length(match).cast("long").alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("valid"),
        ),
    )
    none = F.array().cast("array<struct<rule:string,gap:bigint,size:bigint,valid:boolean>>")
    return F.when(F.array_contains("due", rule.key) & F.col("text").rlike(rule.pattern), hits).otherwise(none)


def _stored(spark, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
