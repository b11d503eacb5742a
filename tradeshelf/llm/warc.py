"""Write pages to indexed WARC archives and read them back by URL.

Executors write the record files and the index. A manifest listing the index sections is written last, atomically, to
commit the archive, so orphaned files from failed or retried tasks are never read.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, struct, unhex

from tradeshelf.llm.batches import map_rows
from tradeshelf.llm.capture_index import LOCATION, CaptureIndex, capture_key, url_key
from tradeshelf.llm.files import MemberWriter, read_byte_ranges
from tradeshelf.llm.tables import store
from tradeshelf.llm.warc_records import (
    compress,
    decompress,
    format_record,
    parse_record,
    payload_digest,
)
from tradeshelf.operators.joins import join_lookup, broadcast_if_small
from tradeshelf.storage import qualify_path, create_text_atomically, exists, read_text

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_url string, payload_digest string,"
    " payload binary"
)
# Records in the same chunk of a file are read by a single task, in offset order.
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class ArchiveLayout:
    """Write options: the minimum payload size to deduplicate, the file and index block sizes, and the gzip level."""

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    block_lines: int = 1000
    compression: int = 3


@dataclass(frozen=True)
class Archive:
    """A WARC archive directory containing ``records``, their ``index`` and a manifest."""

    folder: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        directory: str,
        captured_at: datetime,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> "Archive":
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory with no existing archive.

        Identical payloads are deduplicated: the page with the lowest id becomes a response record and the rest become
        revisit records. Rows that share the lowest id and rows with a null id are also written as responses. Null html
        is written as an empty payload. Every URL, including null, round-trips unchanged. Other columns are ignored, and
        empty input produces an empty archive.
        """
        spark = pages.sparkSession
        directory, warc_date = qualify_path(spark, directory), captured_at.astimezone(
            UTC
        ).strftime("%Y-%m-%dT%H:%M:%SZ")
        if exists(spark, f"{directory}/manifest.json"):
            raise FileExistsError(f"{directory} already holds an archive")

        def write_records(rows: Iterator[dict]) -> Iterator[dict]:
            with MemberWriter(
                f"{directory}/records", ".warc.gz", layout.file_bytes
            ) as writer:
                for page in rows:
                    record = format_record(
                        page, payload_digest(page["payload"]), warc_date
                    )
                    location = writer.append(compress(record, layout.compression))
                    yield {"key": capture_key(page["url"], page["page_id"]), **location}

        resolved_pages = _resolve_revisits(pages, layout.min_revisit_bytes)
        captures = store(
            map_rows(resolved_pages, write_records, f"key string, {LOCATION}"),
            "captures",
        )
        index = CaptureIndex.build(
            captures, f"{directory}/index", layout.block_lines, layout.file_bytes
        )
        create_text_atomically(
            spark,
            f"{directory}/manifest.json",
            json.dumps({"captured_at": warc_date, "sections": index.sections}),
        )
        return cls(directory, index)

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "Archive":
        """Open an archive created by :meth:`write`."""
        directory = qualify_path(spark, directory)
        manifest = json.loads(read_text(spark, f"{directory}/manifest.json"))
        return cls(directory, CaptureIndex(f"{directory}/index", manifest["sections"]))

    def read_captures(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given (``url``, ``page_id``) pairs as ``RECORD_SCHEMA`` rows.

        Revisit records have no payload; see :meth:`resolve`.
        """
        lookup_keys = captures.select("url", col("page_id").cast("long")).toDF(
            "url", "page_id"
        )
        return self._read(
            self.index.search(
                lookup_keys, lambda row: capture_key(row["url"], row["page_id"])
            )
        )

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all captures of each ``url``, including variants with the same URL key, as ``RECORD_SCHEMA`` rows."""
        return self._read(
            self.index.search(
                urls.select("url").toDF("url"), lambda row: f"{url_key(row['url'])} "
            )
        )

    def read_hosts(self, hosts: DataFrame) -> DataFrame:
        """Read all captures of each ``host`` as ``RECORD_SCHEMA`` rows."""
        return self._read(
            self.index.search(
                hosts.select("host").toDF("host"), lambda row: url_key(row["host"])
            )
        )

    def resolve(self, records: DataFrame) -> DataFrame:
        """Fill in the payload of each revisit in ``records`` (``RECORD_SCHEMA``). Each original is read once."""
        records = store(records, "records")
        revisits = records.filter("refers_to IS NOT NULL")
        originals = self.read_captures(
            revisits.selectExpr("refers_to_url AS url", "refers_to AS page_id")
        )
        payloads = originals.filter("refers_to IS NULL").selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        resolved_revisits = join_lookup(
            revisits.drop("payload"),
            payloads.distinct(),
            ["refers_to", "payload_digest"],
        )
        return records.filter("refers_to IS NULL").unionByName(resolved_revisits)

    def _read(self, locations: DataFrame) -> DataFrame:
        records_dir = f"{self.folder}/records"

        def read_records(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                parse_record(decompress(member))
                for member in read_byte_ranges(records_dir, rows)
            )

        # Location rows are tiny compared to their records, so fix the partition count to stop AQE coalescing by size.
        num_partitions = int(
            locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = locations.repartition(
            num_partitions, "file", expr(f"offset div {_CHUNK_BYTES}")
        )
        return map_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            read_records,
            RECORD_SCHEMA,
        )


def _resolve_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and, for revisits, the original's id and URL. Groups by digest rather than payload."""
    payloads = pages.select(
        col("page_id").cast("long"), "url", coalesce("html", lit("")).cast("binary")
    )
    # SHA-1 collisions can be crafted deliberately, so deduplicate on SHA-256 instead.
    payloads = payloads.toDF("page_id", "url", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    eligible = payloads.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    ).groupBy("content")
    digest_groups = eligible.agg(
        F.min(struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last"),
    )
    originals = store(
        digest_groups.filter("original.page_id < last").drop("last"), "originals"
    )
    return join_lookup(payloads, broadcast_if_small(originals), ["content"]).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original.page_id < page_id, original.page_id, NULL) AS refers_to",
        "original.url AS refers_to_url",
    )
