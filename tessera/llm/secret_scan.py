"""Secret scanning with an incremental ledger of text versions.

Each text version is addressed by its SHA-256, so copies of a text are one blob, whatever document
holds them. A ledger table remembers which rules, at which version, have been run on which blob and
what they found. A run scans only the (blob, rule version) pairs that the ledger lacks, appends the
outcome, and joins the findings back to every document that holds the blob. Adding a rule or raising
its version rescans all blobs for that rule alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of, written
from tessera.plans.etl import read_or_empty


@dataclass(frozen=True)
class Rule:
    """A Java pattern whose ``group`` must be at least ``min_length`` characters long."""

    name: str
    pattern: str
    group: int
    min_length: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: Credentials given a value in code or configuration, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)

FINDING = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, findings {FINDING}"


def _pieces(rule: Rule) -> Column:
    """Per match: the lengths of the text before it, of the match and of the checked group."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    lengths = F.transform(
        F.filter(found, lambda x: x["hit"].isNotNull()),
        lambda x: F.struct(
            F.lit(rule.key).alias("rule"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["hit"]).alias("hit"),
            (F.length(x["value"]) >= rule.min_length).alias("valid"),
        ),
    )
    return F.when(F.array_contains("rules", rule.key) & text.rlike(rule.pattern), lengths)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Run on each blob the rules named in its ``rules``; one ledger row per blob, also if rows repeat it."""
    empty = F.array().cast("array<struct<rule:string,gap:int,hit:int,valid:boolean>>")
    pieces = written(
        blobs.select("blob", "rules", F.concat(*[F.coalesce(_pieces(r), empty) for r in rules]).alias("pieces")).dropDuplicates(["blob"]),
        "secret-pieces",
    )
    in_text = Window.partitionBy("blob", "rule").orderBy("pos")
    spans = (
        pieces.select("blob", F.posexplode("pieces").alias("pos", "p"))
        .select("blob", "pos", "p.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(in_text).cast("int"))
        .where("valid")
        .groupBy("blob")
        .agg(F.collect_list(F.struct("rule", (F.col("end") - F.col("hit")).alias("start"), "end")).alias("findings"))
    )
    return pieces.select("blob", "rules").join(spans, "blob", "left").select(
        "blob", "rules", F.coalesce("findings", F.array().cast(FINDING)).cast(FINDING).alias("findings")
    )


def scan_secrets(
    documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Findings of every document: ``path`` and ``findings``, an array of (rule, start, end).

    Positions count code points, the end is exclusive. Matches of one rule don't overlap; those whose
    value is too short are dropped without a second try inside them. Documents without findings, with
    an empty or a NULL text get an empty array. Repeated rows and several versions of a path each give
    a row. ``ledger`` is the folder of the ledger table; runs append to it.
    """
    source = documents.select(F.col(path).alias("path"), text_of(text).alias("text")).withColumn(
        "blob", F.sha2("text", 256)
    )
    versions = written(source.select("path", "blob"), "text-versions")
    keys = F.array(*[F.lit(r.key) for r in rules])
    done = read_or_empty(documents.sparkSession, ledger, LEDGER).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    unseen = (
        versions.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(done, "blob", "left")
        .withColumn("rules", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
        .select("path", "blob", "rules")
    )
    # One text per unseen blob: the path spreads the texts evenly, however often a text is copied.
    texts = source.join(unseen, [source["path"].eqNullSafe(unseen["path"]), source["blob"] == unseen["blob"]]).select(
        unseen["blob"], "rules", "text"
    )
    _scan(texts, rules).write.mode("append").parquet(ledger)

    names = F.create_map(*[x for r in rules for x in (F.lit(r.key), F.lit(r.name))])
    found = (
        read_or_empty(documents.sparkSession, ledger, LEDGER)
        .select("blob", F.explode("findings").alias("f"))
        .select("blob", names[F.col("f.rule")].alias("rule"), "f.start", "f.end")
        .where(F.col("rule").isNotNull())
        .groupBy("blob")
        .agg(F.collect_set(F.struct("rule", "start", "end")).alias("findings"))
    )
    return versions.join(written(found, "secret-findings"), "blob", "left").select(
        F.col("path").alias(path), F.coalesce("findings", F.array().cast(FINDING)).alias("findings")
    )


def span_digest(findings: str, kinds: tuple[str, ...]) -> Column:
    """Findings as ``kind:start:end``, by start and then in the order of ``kinds``, joined by commas."""
    order = F.array(*[F.lit(k) for k in kinds])
    ranked = F.transform(
        F.col(findings), lambda f: F.struct(f["start"].alias("s"), F.array_position(order, f["rule"]), f["end"], f["rule"].alias("k"))
    )
    return F.array_join(
        F.transform(F.array_sort(ranked), lambda f: F.concat_ws(":", f["k"], f["s"].cast("string"), f["end"].cast("string"))), ","
    )


def secret_report(scanned: DataFrame, path: str = "doc_id") -> DataFrame:
    """Per document: how many secrets of each kind, all spans as text, and the SHA-256 of that text."""
    count = lambda kind: F.size(F.filter("findings", lambda f: f["rule"] == kind)).cast("long")
    return scanned.select(
        path,
        *[count(r.name).alias(f"n_{r.name}") for r in RULES],
        span_digest("findings", tuple(r.name for r in RULES)).alias("spans"),
    ).withColumn("base_sha256", F.sha2("spans", 256))
