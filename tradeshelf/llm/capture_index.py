"""A two-level index of web captures, sorted by reversed host so that each site's pages are contiguous.

The lower level stores ``KEY PAGE JSON`` text lines in gzip blocks with a fixed line count. The upper level is a
sparse directory holding the first and last key of each block. A lookup binary-searches the directory, range-reads
each candidate block, and then binary-searches within the block.

The directory has one section per sorted partition, and each task reads only the sections it needs. Only the section
list, which is bounded in size, is broadcast.
"""

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from tradeshelf.llm.batches import map_rows
from tradeshelf.llm.files import MemberWriter, read_byte_ranges
from tradeshelf.llm.warc_records import compress, decompress, encode_target_uri

LOCATION = "file string, offset long, length long"
MAX_SECTIONS = 20_000
# Longer keys are truncated and suffixed with a hash of the full key, which bounds the directory size.
MAX_KEY_CHARS = 400

_URL_RE = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_COMPRESSION_LEVEL = 6
# Keys are printable ASCII, so a prefix plus this character sorts after every key with that prefix.
_MAX_KEY_SENTINEL = "\x7f"


def url_key(url: str | None) -> str:
    """The sort key of an address: ``https://www.Example.com:443/A?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``."""
    host, port, path, query = _URL_RE.fullmatch(encode_target_uri(url).lower()).groups(
        ""
    )
    labels = host.removeprefix("www.").strip(".").split(".")
    key = (
        ",".join(reversed(labels))
        + ("" if port in ("", "80", "443") else f":{port}")
        + ")"
        + (path or "/")
    )
    key += query and "?" + "&".join(sorted(query.split("&")))
    return (
        key
        if len(key) <= MAX_KEY_CHARS
        else key[:MAX_KEY_CHARS] + hashlib.sha256(key.encode()).hexdigest()
    )


def capture_key(url: str | None, page_id: int | None) -> str:
    """Return a capture's index line prefix. Ids are offset and zero-padded so string order matches numeric order."""
    return (
        f"{url_key(url)} {'-' if page_id is None else format(page_id + 2**63, '016x')} "
    )


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``, with the ``first`` key, ``last`` key and location of each directory section."""

    folder: str
    sections: list[dict]

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, lines_per_block: int, file_bytes: int
    ) -> "CaptureIndex":
        """Sort and write ``captures``, whose rows hold a ``key`` from :func:`capture_key` and the record location."""

        def write_section(rows: Iterator[dict]) -> Iterator[dict]:
            with MemberWriter(folder, ".cdxj.gz", file_bytes) as block_writer:
                directory = []
                while block := list(islice(rows, lines_per_block)):
                    keys = [row.pop("key") for row in block]
                    lines = "".join(
                        f"{key}{json.dumps(row)}\n" for key, row in zip(keys, block)
                    )
                    location = block_writer.append(
                        compress(lines.encode(), _COMPRESSION_LEVEL)
                    )
                    directory.append({"first": keys[0], "last": keys[-1], **location})
            if directory:
                with MemberWriter(
                    folder, ".directory.gz", file_bytes
                ) as section_writer:
                    location = section_writer.append(
                        compress(json.dumps(directory).encode(), _COMPRESSION_LEVEL)
                    )
                yield {
                    "first": directory[0]["first"],
                    "last": directory[-1]["last"],
                    **location,
                }

        num_partitions = min(
            int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            MAX_SECTIONS,
        )
        sort_cols = ["key", "file", "offset"]
        sorted_df = captures.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        sections = map_rows(
            sorted_df, write_section, f"first string, last string, {LOCATION}"
        ).collect()
        return cls(folder, [section.asDict() for section in sorted(sections)])

    def search(
        self, requests: DataFrame, prefix_fn: Callable[[dict], str]
    ) -> DataFrame:
        """Return the locations of captures whose index line starts with ``prefix_fn(request)`` for some request.

        Prefixes are deduplicated. Lookups are repartitioned by block, so a prefix that matches much of the archive
        is spread across many tasks.
        """
        folder = self.folder
        sections_bc = requests.sparkSession.sparkContext.broadcast(self.sections)
        lookup_schema = f"prefix string, {LOCATION}"

        def find_sections(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                entry
                for row in rows
                for entry in _filter_entries_by_prefix(
                    sections_bc.value, prefix_fn(row)
                )
            )

        def find_blocks(rows: Iterator[dict]) -> Iterator[dict]:
            for content, prefixes in _read_index_members(folder, rows):
                directory = json.loads(content)
                yield from (
                    entry
                    for prefix in prefixes
                    for entry in _filter_entries_by_prefix(directory, prefix)
                )

        def find_lines(rows: Iterator[dict]) -> Iterator[dict]:
            for content, prefixes in _read_index_members(folder, rows):
                lines = content.splitlines()
                for prefix in prefixes:
                    for line in lines[
                        bisect_left(lines, prefix) : bisect_left(
                            lines, prefix + _MAX_KEY_SENTINEL
                        )
                    ]:
                        yield json.loads(line.split(" ", 2)[2])

        blocks_df = map_rows(
            _partition_by_member(
                map_rows(requests, find_sections, lookup_schema).distinct()
            ),
            find_blocks,
            lookup_schema,
        )
        return map_rows(_partition_by_member(blocks_df), find_lines, LOCATION)


def _filter_entries_by_prefix(entries: list[dict], prefix: str) -> Iterator[dict]:
    """Return the entries of a sorted directory whose key range may contain a key starting with ``prefix``."""
    start = bisect_left(entries, prefix, key=itemgetter("last"))
    end = bisect_left(entries, prefix + _MAX_KEY_SENTINEL, key=itemgetter("first"))
    return ({**entry, "prefix": prefix} for entry in entries[start:end])


def _partition_by_member(lookups_df: DataFrame) -> DataFrame:
    """Repartition and sort so that lookups in the same section or block are adjacent."""
    return lookups_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )


def _read_index_members(
    folder: str, rows: Iterator[dict]
) -> Iterator[tuple[str, Iterator[str]]]:
    """Yield the decompressed text of each member referenced by the sorted rows, with the prefixes to look up in it."""
    for (file, offset, length), group in groupby(
        rows, key=itemgetter("file", "offset", "length")
    ):
        [member] = read_byte_ranges(
            folder, [{"file": file, "offset": offset, "length": length}]
        )
        yield decompress(member).decode(), (row["prefix"] for row in group)
