"""Incremental secret scanning backed by a blob ledger, using only Spark SQL functions.

Each file version is content-addressed by the SHA-256 of its text. The ledger stores the findings for every scanned
(blob, rule version) pair. A run scans only the pairs missing from the ledger, appends them, and joins the findings
back to all paths. The ledger stores match offsets only, never secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.llm.documents import TEXT_OR_EMPTY
from gatelens.llm.spans import find_matches, quoted, index_in, sorted_by
from gatelens.operators.lookups import fits_broadcast, join_salted
from gatelens.runtime import checkpoint
from gatelens.sources.files import exists

LEDGER_SCHEMA = "blob_id binary, rule_version string, spans array<struct<kind: string, start: int, end: int>>"

_BLOB_ID = f"unhex(sha2({TEXT_OR_EMPTY}, 256)) AS blob_id"


@dataclass(frozen=True)
class Rule:
    """Detects leftmost non-overlapping Java regex matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule triggers a rescan for that rule only."""
        definition = f"{self.kind}\n{self.pattern}\n{self.min_length}\n{self.group}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    def spans(self, text: str) -> str:
        """Build a SQL expression for the spans this rule matches in ``text``."""
        secret = (
            f"regexp_extract(m.value, {quoted(self.pattern)}, {self.group})"
            if self.group
            else "m.value"
        )
        matches = f"filter({find_matches(text, self.pattern)}, m -> length({secret}) >= {self.min_length})"
        return f"transform({matches}, m -> named_struct('kind', {quoted(self.kind)}, 'start', m.start, 'end', m.end))"


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)

# The base rules plus PEM private keys, JSON Web Tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,24}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer (?=[A-Za-z_.~+/-]*+[0-9])[\w.~+/-]{20,}+=*+"),
    Rule("url", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet directory of scan results.

    Findings for a (blob, rule version) pair are deterministic, so the ledger stays correct after a partially
    failed run or concurrent runs.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return all ledger entries, including those for retired rule versions."""
        if not exists(self.spark, self.folder):
            return self.spark.range(0).selectExpr(
                f"inline(CAST(array() AS array<struct<{LEDGER_SCHEMA}>>))"
            )
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keys`` (e.g. path and revision), ``blob_id`` and ``spans`` for each row of ``versions``.

        Spans are ``(kind, start, end)`` in code points, sorted by start and then by rule order. Texts are never
        truncated; a null text is treated as the empty blob, which has no spans. Keys may be null or duplicated,
        and empty input returns an empty result.
        """
        paths = checkpoint(
            versions.select(F.struct(*keys).alias("path"), F.expr(_BLOB_ID))
        )
        blob_counts = checkpoint(paths.groupBy("blob_id").count())
        self._record(versions, self._unseen(blob_counts))
        exploded_spans = self._current().selectExpr("blob_id", "explode(spans) AS span")
        findings = exploded_spans.groupBy("blob_id").agg(
            F.expr("collect_set(span) AS spans")
        )
        kinds = [rule.kind for rule in self.rules]
        sorted_spans = sorted_by(
            "coalesce(spans, array())", "item.start", index_in(kinds, "item.kind")
        )
        joined = join_salted(
            paths, findings, ["blob_id"], "left", counts=blob_counts, stored=True
        )
        return joined.selectExpr(
            "path.*", "lower(hex(blob_id)) AS blob_id", f"{sorted_spans} AS spans"
        )

    def _current(self) -> DataFrame:
        return self.entries().filter(
            F.col("rule_version").isin([rule.version for rule in self.rules])
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return blobs not yet scanned by every rule, with per-rule ``seen`` flags (null if no rule has run)."""
        seen_exprs = [
            f"bool_or(rule_version = '{rule.version}')" for rule in self.rules
        ]
        scanned = (
            self._current()
            .groupBy("blob_id")
            .agg(F.expr(f"array({', '.join(seen_exprs)}) AS seen"))
        )
        scan_status = blobs.select("blob_id").join(scanned, "blob_id", "left")
        return checkpoint(
            scan_status.filter("seen IS NULL OR array_contains(seen, false)")
        )

    def _record(self, versions: DataFrame, unscanned: DataFrame) -> None:
        """Scan each pending blob once and append the results to the ledger.

        When the pending IDs are small enough to broadcast, a semi join avoids shuffling already scanned texts.
        """
        unscanned_count = unscanned.count()
        if not unscanned_count:
            return
        texts = versions.selectExpr(_BLOB_ID, f"{TEXT_OR_EMPTY} AS text")
        if exists(self.spark, self.folder) and fits_broadcast(
            unscanned.select("blob_id"), unscanned_count
        ):
            texts = texts.join(
                F.broadcast(unscanned.select("blob_id")), "blob_id", "left_semi"
            )
        scan_exprs = ", ".join(
            f"struct('{rule.version}' AS rule_version, IF(seen[{index}], NULL, {rule.spans('text')}) AS spans)"
            for index, rule in enumerate(self.rules)
        )
        pending = texts.dropDuplicates(["blob_id"]).join(unscanned, "blob_id")
        new_entries = pending.selectExpr(
            "blob_id", f"inline(array({scan_exprs}))"
        ).filter("spans IS NOT NULL")
        new_entries.write.mode("append").parquet(self.folder)
