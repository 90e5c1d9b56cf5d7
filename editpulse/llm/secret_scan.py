"""Incremental secret scanning backed by a ledger, using only built-in DataFrame functions.

Each document revision is keyed by the SHA-256 of its text (its *blob*), and each rule by a hash of
its definition (its *version*). The ledger records which rule versions have scanned which blobs,
along with the findings. Only missing pairs are scanned, so unchanged or duplicate text is never
rescanned, and editing one rule reruns only that rule. Findings are then joined back to every
occurrence of the blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from editpulse.llm.documents import text_or_empty
from editpulse.operators.hot_keys import salted_lookup_join
from editpulse.sources import storage
from editpulse.sources.workspace import Workspace


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches `secret` immediately after the prefix `lead_in`.

    Both are Java regexes without capturing groups, and `secret` must not match the empty string.
    Matches are leftmost and non-overlapping. Those shorter than `min_length` are then dropped.
    With `covers_lead_in` the span is the full match, but `min_length` still applies to the secret.
    """

    kind: str
    secret: str
    lead_in: str = ""
    min_length: int = 1
    covers_lead_in: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with the secret as its only capturing group."""
        return (
            f"(?:{self.lead_in})({self.secret})" if self.lead_in else f"({self.secret})"
        )

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead_in=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Standard credential formats: PEM keys, JSON web tokens, HTTP bearer tokens, passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"[\w.~+/-]+=*", lead_in=r"Bearer\x20+", min_length=20),
    SecretRule(
        "url_password", r"[^\s/@:]++(?=@)", lead_in=r"://[^\s/@:]*+:", min_length=6
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_SCHEMA = "array<struct<version: string, start: long, end: long>>"


class BlobLedger:
    """An append-only Parquet table of each `blob`, the rule `versions` applied, and `findings`.

    Each row is valid independently and duplicates are ignored, so an interrupted or concurrent scan
    may repeat work but never produces incorrect results.
    """

    SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        storage.make_dirs(spark, path)

    def entries(self) -> DataFrame:
        """Read the raw ledger rows, one per blob and scan."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def per_blob(self, column: str) -> DataFrame:
        """Merge each blob's `versions` or `findings` across scans, omitting blobs with none."""
        distinct_values = array_distinct(flatten(collect_list(column))).alias(column)
        return (
            self.entries().filter(size(column) > 0).groupBy("blob").agg(distinct_values)
        )

    def record(self, entries: DataFrame) -> None:
        """Append scan results to the ledger."""
        entries.write.mode("append").parquet(self.path)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    place_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `place_columns` (e.g. path and revision) and the `spans` of its secrets.

    A span has a `kind`, a `start` and an exclusive `end`, in code points. It excludes the prefix
    unless the rule sets `covers_lead_in`. Spans are sorted by start, then by rule order. Null,
    empty or secret-free text has no spans. `place_columns` values may be null or duplicated, other
    columns are ignored, and empty input returns no rows. If `ledger_path` is omitted, a new ledger
    is created in the shared directory.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("give at least one rule, and none twice")
    workspace = Workspace(docs.sparkSession, "secret-scan")
    ledger = BlobLedger(docs.sparkSession, ledger_path or workspace.path("ledger"))
    hashed_docs = docs.select(
        struct(*place_columns).alias("place"),
        xxhash64(*place_columns).alias("site"),
        unhex(sha2(text_or_empty(text_column), 256)).alias("blob"),
        text_or_empty(text_column).alias("text"),
    )
    blob_locations = workspace.save(hashed_docs.drop("text"))

    # Scan each blob at one location. Adding `site` to the join key avoids skew from duplicates.
    unscanned = workspace.save(_find_unscanned_blobs(blob_locations, ledger, rules))
    if not unscanned.isEmpty():
        ledger.record(
            _scan_blobs(
                hashed_docs.join(unscanned.hint("shuffle_hash"), ["blob", "site"]),
                rules,
            )
        )

    findings = salted_lookup_join(
        blob_locations, ledger.per_blob("findings"), ["blob"], ["site"]
    )
    return workspace.finish(
        findings.select("place.*", _get_active_spans(rules).alias("spans"))
    )


def _find_unscanned_blobs(
    blob_locations: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs not yet scanned by every rule, with one `site` and the missing `versions`."""
    blobs = blob_locations.groupBy("blob").agg(F.min("site").alias("site"))
    scanned_versions = coalesce("versions", array().cast("array<string>"))
    missing_versions = array_except(
        lit([rule.version for rule in rules]), scanned_versions
    )
    joined = blobs.join(ledger.per_blob("versions"), "blob", "left")
    return joined.withColumn("versions", missing_versions).filter(size("versions") > 0)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the `text` of each `blob` with its pending rule `versions` and return ledger entries.

    Spark returns regex matches without offsets, so these are computed as a running sum of match and
    gap lengths. This takes linear time regardless of the number of matches.
    """
    matches = flatten(array_compact(array(*map(_extract_matches, rules))))
    exploded = (
        blobs.select("blob", "versions", inline_outer(matches))
        .repartition("blob")
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("blob", "version").orderBy("number"))
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    findings = collect_list(when(col("is_long_enough"), finding)).alias("findings")
    return exploded.withColumn("end", end).groupBy("blob", "versions").agg(findings)


def _extract_matches(rule: SecretRule) -> Column:
    """Return a rule's matches with end offsets relative to the previous match, or null if none."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("secret"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.covers_lead_in else "secret"]).alias(
                "length"
            ),
            (F.length(part["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    should_extract = array_contains("versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    without_last_gap = F.filter(parts, lambda part: part["match"].isNotNull())
    return when(should_extract, transform(without_last_gap, build_match))


def _get_active_spans(rules: Sequence[SecretRule]) -> Column:
    """Return a blob's findings as sorted spans, excluding those from inactive rule versions."""
    versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_index = (
            array_position(versions, finding["version"]).cast("int").alias("rule")
        )
        return struct(
            finding["start"].alias("start"), rule_index, finding["end"].alias("end")
        )

    def to_span(key: Column) -> Column:
        kind = element_at(kinds, key["rule"]).alias("kind")
        return struct(kind, key["start"].alias("start"), key["end"].alias("end"))

    sort_keys = transform(
        coalesce("findings", array().cast(_FINDINGS_SCHEMA)), to_sort_key
    )
    return transform(
        sort_array(F.filter(sort_keys, lambda key: key["rule"] > 0)), to_span
    )


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    mask: str = "[SECRET]",
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows of `docs` with every secret replaced by `mask`.

    Overlapping spans share one mask. If `docs` has a `length_column`, it is updated for redacted
    rows. Null or secret-free text and all other columns are unchanged.
    """
    join_key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))
    texts = docs.select(join_key.alias("place"), col(text_column).alias("text"))
    scanned = scan_secrets(texts, ledger_path, rules, place_columns=["place"])
    spans = scanned.select("place", inline("spans")).repartition("place").distinct()

    # Keep the text from the maximum preceding end offset to each span that starts at or after it.
    span_window = Window.partitionBy("place").orderBy("start", "end", "kind")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kept_range = when(col("start") >= col("kept_from"), struct("kept_from", "start"))
    kept_ranges = (
        spans.withColumn("kept_from", zeroifnull(previous_max_end))
        .groupBy("place")
        .agg(
            sort_array(collect_list(kept_range)).alias("kept"),
            F.max("end").alias("last_end"),
        )
    )

    text = col("row")[text_column]

    def slice_text(bounds: Column) -> Column:
        return substr(
            text, bounds["kept_from"] + 1, bounds["start"] - bounds["kept_from"]
        )

    parts = array_append(
        transform("kept", slice_text), substr(text, col("last_end") + 1)
    )
    redacted_text = array_join(parts, mask)
    redacted_row = col("row").withField(text_column, redacted_text)
    if length_column in docs.columns:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    keyed_docs = docs.select(join_key.alias("place"), struct("*").alias("row"))
    joined = keyed_docs.join(kept_ranges.hint("shuffle_hash"), "place", "left")
    row = when(col("kept").isNull(), col("row")).otherwise(redacted_row)
    return joined.select(inline(array(row)))
