"""Secret scanning with an incremental ledger of text versions.

Every version of every document is addressed by the SHA-256 of its text. The
ledger remembers which (text, rule version) pairs have been scanned and what was
found. A run scans only the pairs that the ledger lacks, each once however many
documents hold that text, appends them, and joins the findings back to all
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikemart.llm.texts import text_or_empty
from strikemart.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise `version` whenever anything else changes, so that old texts are scanned again.

    Matches are taken from left to right without overlap; those whose `group`
    has fewer than `least` characters are dropped afterwards.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is matched whole, so shorter runs can be left out by the pattern itself.
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

LEDGER = "blob string, rule string, version int, starts array<long>, ends array<long>"
_MATCHES = "array<struct<gap:int,size:int,kept:boolean>>"

REDACTED = "[REDACTED]"


def _matches(rule: Rule) -> Column:
    """Per match of a rule in `text`: characters since the match before, its own characters, and whether it is kept."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.slice(F.transform(F.split("text", rule.pattern, -1), F.length), F.lit(1), F.size(found))
    kept = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda x: F.length(x) >= rule.least)
    each = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), kept.alias("kept")).cast(_MATCHES)
    return F.when(F.rlike("text", pattern), each).otherwise(F.array().cast(_MATCHES))


def blob(column: str = "text") -> Column:
    """The content address of a text, null as empty."""
    return F.sha2(text_or_empty(column), 256)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans the texts that the ledger lacks, appends what it finds, and returns the ledger's entries for `rules`.

    The ledger is a Parquet folder, made if it does not exist; one run at a
    time may write it. Starts and ends are in characters, ends exclusive. An
    entry without starts says that the text is clean under that rule version.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    current = spark.createDataFrame([(r.kind, r.version) for r in rules], "rule string, version int")
    known = spark.read.schema(LEDGER).parquet(ledger).join(F.broadcast(current), ["rule", "version"], "left_semi")
    texts = docs.select(blob().alias("blob"), text_or_empty().alias("text")).distinct()
    if not known.isEmpty():
        seen = known.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        texts = texts.join(seen, "blob", "left").where(F.size(F.coalesce("seen", F.array())) < len(rules))
    else:
        texts = texts.withColumn("seen", F.array().cast("array<string>"))
    due = [
        F.when(
            ~F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), rule.kind),
            F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.version).alias("version"), _matches(rule).alias("matches")),
        )
        for rule in rules
    ]
    scanned = texts.select("blob", F.explode(F.array_compact(F.array(*due))).alias("s"))
    each = scanned.select("blob", "s.rule", "s.version", F.posexplode_outer("s.matches").alias("nth", "m"))
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("blob", "rule", "version").orderBy("nth"))
    spans = each.select("blob", "rule", "version", "m.kept", (end - F.col("m.size")).alias("start"), end.alias("end"))
    found = spans.groupBy("blob", "rule", "version").agg(F.array_sort(F.collect_list(F.when(F.col("kept"), F.struct("start", "end")))).alias("f"))
    found.select("blob", "rule", "version", F.col("f.start").alias("starts"), F.col("f.end").alias("ends")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).join(F.broadcast(current), ["rule", "version"], "left_semi")


def findings(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document with secrets: the columns of `docs` and `secrets`, an array of (start, place, end, kind).

    Sorted by start, then by the place of the kind in `rules`. Documents
    without secrets have null there.
    """
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    unclean = scan(docs, ledger, rules).where(F.size("starts") > 0)
    spans = F.transform(
        F.arrays_zip("starts", "ends"),
        lambda x: F.struct(x["starts"].alias("start"), order[F.col("rule")].alias("place"), x["ends"].alias("end"), F.col("rule").alias("kind")),
    )
    by_blob = unclean.groupBy(F.col("blob").alias("__blob")).agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("secrets"))
    return docs.withColumn("__blob", blob()).join(by_blob, "__blob", "left").drop("__blob")


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Per document: doc_id, how many secrets of each kind, their spans as text and the digest of that text.

    Spans read `kind:start:end`, joined by commas. Without `ledger` a new one is
    started. Null texts count as empty; repeated rows are all returned.
    """
    ledger = ledger or new_work_dir(docs.sparkSession, "secret-ledger")
    found = findings(docs.select("doc_id", "text"), ledger).select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))
    spans = F.array_join(F.transform("secrets", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("secrets", lambda x: x["kind"])
    count = [(F.size("secrets") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *count, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def redact(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """All documents, with every secret in `text` replaced by a mark; `n_chars`, if there, follows the new text.

    Overlapping secrets share one mark. Null texts stay null.
    """
    ledger = ledger or new_work_dir(docs.sparkSession, "secret-ledger")
    found = findings(docs.select(F.struct("*").alias("doc"), "text"), ledger)
    text = F.expr(
        f"""aggregate(secrets, named_struct('done', 0L, 'out', ''),
            (a, x) -> named_struct(
                'done', greatest(a.done, x.end),
                'out', if(x.start < a.done, a.out, concat(a.out, substr(text, int(a.done + 1), int(x.start - a.done)), '{REDACTED}'))),
            a -> concat(a.out, substr(text, int(a.done + 1))))"""
    )
    cleaned = found.withColumn("cleaned", F.when(F.col("secrets").isNull(), F.col("text")).otherwise(text))
    new = {"text": F.col("cleaned"), "n_chars": F.when(F.col("secrets").isNull(), F.col("doc.n_chars") if "n_chars" in docs.columns else None).otherwise(F.length("cleaned"))}
    kinds = dict(docs.dtypes)
    return cleaned.select(*[new[c].cast(kinds[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])
