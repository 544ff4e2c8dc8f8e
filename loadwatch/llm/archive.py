"""A content-addressed archive of WARC records with deduplicated payloads and verbatim headers.

    <path>/payloads   digest (SHA-256), payload
    <path>/headers    position, head, digest, payload_bytes

The digest is computed from the payload bytes, never taken from a header, and is verified whenever
a payload is read. Records are reconstructed by joining the two tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm.warc import base32_sha1, build_revisit_head, get_warc_field
from loadwatch.operators.joins import (
    join_group_stats,
    skew_safe_join,
    flag_possible_duplicates,
)
from loadwatch.session import materialize

# Archives are written once and retained long term, so favour compression ratio over write speed.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    def store(self, records: DataFrame) -> None:
        """Create the archive from `records` (`position`, `head`, `payload`); fail if it exists.

        Null heads and payloads are stored as empty. Duplicate rows are preserved, and empty input
        creates an empty archive. A payload that fails its declared SHA-1 raises an error. Payloads
        are deduplicated map-side; if few enough have duplicates, the rest skip the shuffle.
        """
        payloads, headers = _split_payloads_and_headers(records)
        self._write(payloads, "payloads")
        # Write headers last so that they never reference a missing payload.
        self._write(headers, "headers")

    def add(self, records: DataFrame) -> None:
        """Append a later crawl. Behaves like `store`, but writes only payloads not yet archived.

        Existing records are skipped, so an interrupted run is safe to retry. No existing file is
        rewritten and no stored payload is read. Concurrent writers are not supported.
        """
        payloads, headers = _split_payloads_and_headers(records)
        new_payloads = payloads.join(self.payloads().select("digest"), "digest", "anti")
        self._write(new_payloads, "payloads", "append")
        join_key = F.struct(
            "position", "digest", F.sha2("head", 256).alias("head")
        ).alias("id")
        new_headers = headers.select("*", join_key).join(
            self.headers().select(join_key), "id", "anti"
        )
        self._write(new_headers.drop("id"), "headers", "append")

    def headers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/headers")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads")

    def records(self, headers: DataFrame | None = None) -> DataFrame:
        """Reconstruct the original records byte for byte for `headers` (default: all headers).

        A missing or corrupt payload raises an error. Adaptive query execution handles digest skew.
        """
        headers = self.headers() if headers is None else headers
        digest_matches = _content_hash().eqNullSafe(F.col("digest"))
        payload = _value_or_raise(
            F.col("payload"), digest_matches, "a payload is missing or altered for "
        )
        joined = headers.join(self.payloads().hint("merge"), "digest", "left")
        return joined.select("position", "head", payload.alias("payload"))

    def records_with_revisits(self, min_payload_bytes: int = 0) -> DataFrame:
        """Return the records, deduplicating payloads of at least `min_payload_bytes`.

        Among responses sharing a payload, the one with the highest (position, record ID) is
        canonical. It and its exact duplicates are unchanged; the rest become revisit records of it.
        """
        record_id = get_warc_field("WARC-Record-ID")
        is_eligible = (
            get_warc_field("WARC-Type") == "response"
        ) & record_id.isNotNull()
        record_ref = F.struct(
            "position",
            record_id.alias("id"),
            get_warc_field("WARC-Target-URI").alias("uri"),
            get_warc_field("WARC-Date").alias("date"),
        )
        headers = self.headers().withColumn(
            "own",
            F.when(
                is_eligible & (F.col("payload_bytes") >= min_payload_bytes), record_ref
            ),
        )
        canonical_ref = F.when(F.count("own") > 1, F.max("own")).alias("owner")
        joined = join_group_stats(
            headers,
            headers.groupBy("digest").agg(canonical_ref).dropna(),
            ["digest"],
            "left",
        )
        is_revisit = F.coalesce(F.col("owner") != F.col("own"), F.lit(False))
        revisit_head = build_revisit_head(
            F.col("owner.id"), F.col("owner.uri"), F.col("owner.date")
        )
        revisits = joined.filter(is_revisit).select(
            "position", revisit_head, F.lit(b"")
        )
        return self.records(joined.filter(~is_revisit)).union(revisits)

    def _write(self, df: DataFrame, table_name: str, mode: str = "error") -> None:
        df.write.options(**_COMPRESSION_OPTIONS).parquet(
            f"{self.path}/{table_name}", mode
        )


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """Return each record's `key`, `record_type`, and resolved payload size and SHA-1.

    A revisit takes the size and SHA-1 of its target record, with the target's key as `refers_to`.
    All three are null if the target is not in `records`. Payloads are never shuffled.
    """
    metadata = materialize(
        records.select(
            key.alias("key"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
            get_warc_field("WARC-Type").alias("record_type"),
            get_warc_field("WARC-Record-ID").alias("id"),
            get_warc_field("WARC-Refers-To").alias("target"),
        )
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = metadata.filter(~is_revisit)
    targets = originals.select(
        F.col("id").alias("target"), F.col("key").alias("refers_to"), *payload_cols
    )
    revisits = metadata.filter(is_revisit).drop(*payload_cols)
    referenced_targets = targets.join(
        revisits.select("target").distinct(), "target", "semi"
    )
    resolved = skew_safe_join(
        revisits, referenced_targets.dropDuplicates(["target"]), "target", "left"
    )
    return originals.unionByName(resolved, allowMissingColumns=True).drop(
        "id", "target"
    )


def _split_payloads_and_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `records` into deduplicated payload rows and per-record header rows."""
    coalesced_cols = {
        name: F.coalesce(name, F.lit(b"")) for name in ("head", "payload")
    }
    records = records.select("position", "head", "payload").withColumns(coalesced_cols)
    flagged = flag_possible_duplicates(records.select("payload"), ["payload"])
    payloads = flagged.filter("NOT may_repeat").union(
        flagged.filter("may_repeat").distinct()
    )
    digest = _value_or_raise(
        _content_hash(),
        _matches_declared_digest(),
        "a payload contradicts its digest in ",
    )
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return (
        payloads.select(_content_hash().alias("digest"), "payload"),
        records.select("position", "head", digest.alias("digest"), payload_bytes),
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _matches_declared_digest() -> Column:
    """Return false only if a complete response does not match its declared Base32 payload SHA-1."""
    declared_digest = F.upper(get_warc_field("WARC-Payload-Digest"))
    is_verifiable = (
        declared_digest.rlike("^SHA1:[A-Z2-7]{32}$")
        & (get_warc_field("WARC-Type") == "response")
        # With these headers, the declared digest may cover bytes other than the stored payload.
        & ~F.decode("head", "ISO-8859-1").rlike(
            r"(?i)\n(WARC-Truncated|WARC-Segment-Number|Transfer-Encoding):"
        )
    )
    actual_digest = F.concat(F.lit("SHA1:"), base32_sha1(F.col("payload")))
    return F.when(is_verifiable, declared_digest == actual_digest).otherwise(True)


def _value_or_raise(value: Column, condition: Column, error_prefix: str) -> Column:
    record_id = F.coalesce(
        get_warc_field("WARC-Record-ID"), F.lit("a record without id")
    )
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat(F.lit(error_prefix), record_id))
    )
