"""Find passwords, keys and other secrets in every version of every document, each text once.

Texts are addressed by their content: equal texts are one blob, whatever
documents or versions hold them. A ledger keeps, for each blob, the rules it
was scanned with and what they found. A run scans only pairs of blob and rule
version that the ledger lacks, appends them, and joins the findings back to
all documents. A changed rule gets a new version and is the only one to run
over the old texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.sources.tables import path_exists


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret. Matches whose `group` has fewer than `min_chars` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


# Values given to a name such as password, cloud access keys, and long hexadecimal digests or keys.
BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    # A run of these characters is matched whole or not at all, so its least length can stand in the pattern.
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
]
# Private key blocks, signed web tokens, and logins inside of addresses.
FURTHER_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
]
_SPANS = "array<struct<start: int, end: int, rule: string>>"
_FOUND = "array<struct<start: int, rank: int, end: int, kind: string>>"
_LEDGER = f"blob binary, scanned array<string>, spans {_SPANS}"


def _none(kind: str) -> Column:
    return F.array().cast(kind)


def _spans(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive) of a rule's matches, in characters.

    The text between the matches and the matches themselves, put together,
    are the text, so running lengths give the places.
    """
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    # The last stretch has no match after it, so its match is null.
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule"))
        counts = F.char_length(pair["value"]) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(counts, F.array_append(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), _none(_SPANS).alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, start, step, lambda x: x["found"])).otherwise(_none(_SPANS))


def scan(docs: DataFrame, rules: Sequence[SecretRule], ledger: str) -> DataFrame:
    """Every row's secrets: all its columns but `text`, and `spans` by start, then in the order of the rules.

    Each row is one version of one document; rows may repeat. A null text is
    empty, an empty table gives no rows. `ledger` is a folder that this job
    adds to; it may be absent. Two runs at the same time may scan a text
    twice, which changes no result. A span has start, rank (the place of its
    rule), end (exclusive) and kind. A column of the documents that is named
    spans is replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    texts = docs.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        scanned = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("known"))
        texts = texts.join(scanned, "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("known", _none("array<string>")))
    texts = texts.withColumn("scanned", wanted).filter(F.size("scanned") > 0)
    found = [F.when(F.array_contains("scanned", rule.key), _spans(F.col("text"), rule)).otherwise(_none(_SPANS)) for rule in rules]
    texts.select("blob", "scanned", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)

    versions = docs.withColumn("__blob", blob).drop("text", "spans")
    findings = _findings(spark.read.schema(_LEDGER).parquet(ledger), rules).withColumnRenamed("blob", "__blob")
    return versions.join(findings, "__blob", "left").drop("__blob").withColumn("spans", F.coalesce("spans", _none(_FOUND)))


def _findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """blob and spans of the texts in which these versions of the rules found something."""
    places = F.create_map(*[F.lit(x) for rank, rule in enumerate(rules) for x in (rule.key, rank)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])

    def named(span: Column) -> Column:
        rank = places[span["rule"]]
        return F.struct(span["start"].alias("start"), rank.alias("rank"), span["end"].alias("end"), F.get(kinds, rank).alias("kind"))

    current = F.filter("spans", lambda span: F.map_contains_key(places, span["rule"]))
    hits = ledger.select("blob", current.alias("spans")).filter(F.size("spans") > 0)
    spans = F.array_distinct(F.flatten(F.collect_list("spans")))
    return hits.groupBy("blob").agg(F.array_sort(F.transform(spans, named)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
