"""Extract the main text of web pages by removing boilerplate that repeats across a host.

The words of a host's distinct pages are concatenated and indexed with a suffix array, which makes identical word
n-grams ("runs") adjacent. N-grams that occur in many pages form the host's template. Blocks covered by them are removed
and unique blocks are kept, without relying on markup. Markup that does identify menus, ads, comments or the article is
also used, since rotating ads and reader comments never repeat and a host may have only one page.

Sections and language editions of a host often have their own menus, which appear on only a small fraction of its
pages. Detection is therefore repeated on the unmarked blocks of each section, identified by the first path segment.

Large hosts are hash-partitioned into groups of bounded size, each with its own suffix array. An n-gram that reaches a
given relative support across the host must reach it in at least one group, so each group generates candidates, which
are then counted over all pages (the SON algorithm: Savasere, Omiecinski and Navathe, 1995). The result does not depend
on the group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
)

from tradeshelf.llm.arrays import (
    sizes_to_bounds,
    coverage_mask,
    segment_ids,
    concat_ranges,
    remaining_in_segment,
    find_segment_bounds,
    segment_sums,
)
from tradeshelf.llm.batches import map_rows
from tradeshelf.llm.html_blocks import Zone, extract_visible_blocks
from tradeshelf.llm.tables import store
from tradeshelf.llm.words import NOT_SPACE, Words, window_hashes
from tradeshelf.operators.joins import join_lookup, broadcast_if_small

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_PATH_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?[^/?#]*/*([^?#]*)"
_MAX_SEEN_PAGES = 2**18


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a word n-gram as part of a host's template.

    An n-gram is ``run_words`` words, or an entire block if that is shorter. It is part of the template if it occurs in
    at least ``min_pages`` distinct pages and ``min_percent`` of all of them. Articles quote one another, so the
    stricter ``content_*`` thresholds apply inside marked content. A block is removed if the template covers at least
    ``min_cover`` of its words. Each suffix array is built from about ``group_pages`` pages.

    Outside marked content, an n-gram is also part of a section's template if it occurs there in at least
    ``section_min_pages`` and ``min_percent`` of the section's distinct pages. The section must also have
    ``section_min_pages`` distinct paths, since otherwise its pages may be versions of a single article.
    """

    run_words: int = 8
    min_pages: int = 2
    min_percent: int = 30
    content_min_pages: int = 8
    content_min_percent: int = 80
    min_cover: float = 0.5
    group_pages: int = 200
    section_min_pages: int = 5


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each row of ``pages``, extracted from its full ``html``.

    Blocks are joined with newlines in document order. ``n_chars`` is the text length, and ``n_template_blocks`` counts
    the blocks removed by template detection rather than by markup.

    Null or empty html produces empty text. Pages with identical content are counted once, so duplicates are not
    mistaken for boilerplate. Pages without a host are filtered by markup only. Other columns are not read. Empty input
    returns an empty DataFrame.
    """

    def extract_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for page in rows:
            blocks = _extract_content_blocks(page["html"])
            ngrams = (page["runs"] or []) + (page["section_runs"] or [])
            unique_blocks = (
                _remove_template_blocks(
                    blocks, ngrams, page["content_runs"] or [], rule
                )
                if ngrams
                else blocks
            )
            best_zone = max((zone for zone, _ in unique_blocks), default=None)
            text = "\n".join(text for zone, text in unique_blocks if zone == best_zone)
            metrics = {
                "n_chars": len(text),
                "n_template_blocks": len(blocks) - len(unique_blocks),
            }
            yield {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                **metrics,
            }

    templates = detect_host_templates(pages, rule)
    host_templates = templates.filter("section IS NULL").drop("section")
    section_templates = templates.filter("section IS NOT NULL").selectExpr(
        "host", "section", "runs AS section_runs"
    )
    joined_df = join_lookup(
        _add_url_parts(pages), broadcast_if_small(host_templates), ["host"]
    )
    joined_df = join_lookup(
        joined_df, broadcast_if_small(section_templates), ["host", "section"]
    )
    page_id_field = f"page_id {joined_df.schema['page_id'].dataType.simpleString()}"
    return map_rows(
        joined_df,
        extract_partition,
        f"{page_id_field}, url string, text string, n_chars long, n_template_blocks long",
    )


def detect_host_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the template n-gram hashes per ``host`` and ``section``, as ``runs`` and the stricter ``content_runs``.

    Hosts and sections without a template are omitted. A null section denotes the whole host, and ``content_runs`` is
    populated only for those rows.
    """
    key_cols = ["host", "section"]
    pages_df = _add_url_parts(pages).filter("host IS NOT NULL")
    num_groups = ceil(count("*") / rule.group_pages)
    hosts_df = pages_df.groupBy("host").agg(num_groups.alias("groups"))
    sections_df = pages_df.groupBy(*key_cols).agg(
        num_groups.alias("section_groups"), count_distinct("path").alias("paths")
    )
    sections_df = store(
        sections_df.filter(col("paths") >= rule.section_min_pages), "sections"
    )
    joined_df = join_lookup(
        pages_df,
        broadcast_if_small(store(hosts_df.filter("groups > 1"), "large-hosts")),
        ["host"],
    )
    joined_df = join_lookup(joined_df, broadcast_if_small(sections_df), key_cols)
    joined_df = joined_df.selectExpr(
        *key_cols, "html", "coalesce(groups, 1) AS groups", "section_groups"
    )
    key_schema = "host string, section string"
    contents_df = map_rows(
        joined_df,
        _deduplicate_page_contents,
        f"{key_schema}, group long, groups long, content binary",
    )

    def generate_candidates(group: pa.Table) -> pa.Table:
        ngrams = _GroupTokenStream(group["content"], rule.run_words).frequent_runs(
            rule, group["groups"][0].as_py()
        )
        return (
            group.select([*key_cols, "groups"])
            .take(np.zeros(len(ngrams), int))
            .append_column("run", pa.array(ngrams))
        )

    def count_support(group: pa.Table, candidates: pa.Table) -> pa.Table:
        ngrams = np.sort(candidates["run"].to_numpy())
        page_counts = np.zeros(len(candidates), np.int64)
        if len(group) and len(ngrams):
            page_counts = _GroupTokenStream(group["content"], rule.run_words).holders(
                ngrams
            )
        # The row with a null "run" holds the group's distinct page count.
        counts = {
            "run": pa.array([None, *ngrams], pa.int64()),
            "pages": [len(group["content"].unique()), *page_counts],
        }
        key_source = group if len(group) else candidates
        return pa.table(
            {
                **{
                    name: pa.repeat(key_source[name][0], len(ngrams) + 1)
                    for name in key_cols
                },
                **counts,
            }
        )

    grouped_contents = contents_df.groupBy(*key_cols, "group")
    candidates_df = grouped_contents.applyInArrow(
        generate_candidates, f"{key_schema}, groups long, run long"
    ).distinct()
    grouped_candidates = candidates_df.selectExpr(
        *key_cols, "explode(sequence(0, groups - 1)) AS group", "run"
    ).groupBy(*key_cols, "group")
    partial_counts_df = grouped_contents.cogroup(grouped_candidates).applyInArrow(
        count_support, f"{key_schema}, run long, pages long"
    )
    totals_df = partial_counts_df.groupBy(*key_cols, "run").agg(
        F.sum("pages").alias("pages")
    )
    support_df = totals_df.groupBy(*key_cols).agg(
        F.max("pages").alias("total"), collect_list(struct("*")).alias("counts")
    )

    def build_filter_expr(min_pages: int, min_percent: int) -> str:
        return f"array_compact(filter(counts, c -> c.pages >= {min_pages} AND 100 * c.pages >= {min_percent} * total).run)"

    host_expr, section_expr = (
        build_filter_expr(min_pages, rule.min_percent)
        for min_pages in (rule.min_pages, rule.section_min_pages)
    )
    templates = support_df.selectExpr(
        *key_cols,
        f"IF(section IS NULL, {host_expr}, {section_expr}) AS runs",
        f"IF(section IS NULL, {build_filter_expr(rule.content_min_pages, rule.content_min_percent)}, array()) AS content_runs",
    )
    return store(templates.filter("size(runs) > 0"), "templates")


def _add_url_parts(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    path = regexp_extract(lower("url"), _PATH_PATTERN, 1)
    parsed_df = pages.select(
        "page_id", "url", "html", host, path, substring_index(path, "/", 1)
    )
    return parsed_df.toDF("page_id", "url", "html", "host", "path", "section")


def _extract_content_blocks(html: str | None) -> list[tuple[Zone, str]]:
    return [
        (zone, text)
        for zone, text in extract_visible_blocks(html or "")
        if zone > Zone.FURNITURE
    ]


def _deduplicate_page_contents(pages: Iterator[dict]) -> Iterator[dict]:
    """Yield each page's compressed text and group id, at both host and section level.

    Duplicate pages hash to the same group, so each task only needs to emit one copy.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for page in pages:
        blocks = _extract_content_blocks(page["html"])
        content = "\n".join(text for _, text in blocks).encode()
        digest = xxhash.xxh3_128_intdigest(f"{page['host']} ".encode() + content)
        scopes = [(None, page["groups"], content)]
        if page["section_groups"]:
            # Replace the marked blocks with the digest so that pages differing only in those blocks stay distinct.
            unmarked_text = "\n".join(
                [
                    f"{digest:x}",
                    *(text for zone, text in blocks if zone == Zone.UNMARKED),
                ]
            )
            scopes.append(
                (page["section"], page["section_groups"], unmarked_text.encode())
            )
        if len(seen) >= _MAX_SEEN_PAGES:
            seen.clear()
        for section, num_groups, text in scopes:
            if content and (section, digest) not in seen:
                seen.add((section, digest))
                group_fields = {
                    "host": page["host"],
                    "section": section,
                    "group": digest % num_groups,
                    "groups": num_groups,
                }
                yield group_fields | {"content": compress(text)}


def _remove_template_blocks(
    blocks: list[tuple[Zone, str]],
    ngrams: list[int],
    content_ngrams: list[int],
    rule: TemplateRule,
) -> list[tuple[Zone, str]]:
    stream = _TokenStream([text.encode() for _, text in blocks], rule.run_words)
    is_marked = np.array([zone > Zone.UNMARKED for zone, _ in blocks], bool)[
        stream.block_of[stream.starts]
    ]
    hashes = stream.run_hashes()[stream.starts]
    starts = stream.starts[
        np.where(is_marked, np.isin(hashes, content_ngrams), np.isin(hashes, ngrams))
    ]
    covered_counts = segment_sums(
        coverage_mask(starts, starts + rule.run_words, stream.bounds[-1]), stream.bounds
    )
    return [
        block
        for block, coverage in zip(blocks, covered_counts / np.diff(stream.bounds))
        if coverage < rule.min_cover
    ]


class _TokenStream:
    """The concatenated words of a list of blocks. A short block is padded to one n-gram and only matches in full."""

    def __init__(self, blocks: list[bytes], ngram_size: int):
        self.run_words = ngram_size
        self.words = Words.split(
            pa.array(blocks, pa.large_binary()), NOT_SPACE, lower=False
        )
        self.bounds = sizes_to_bounds(np.maximum(self.words.counts, ngram_size))
        self.block_of, self.starts = segment_ids(self.bounds), np.flatnonzero(
            remaining_in_segment(self.bounds) >= ngram_size
        )

    def run_hashes(self) -> np.ndarray:
        """Return the hash of the n-gram at each position. Hashes are stable across tasks."""
        hashes = self._padded(self.words.vocabulary_hashes()[self.words.codes])
        return window_hashes(hashes, self.run_words).view(np.int64)

    def _padded(self, values: np.ndarray) -> np.ndarray:
        stream = np.zeros(self.bounds[-1], values.dtype)
        stream[concat_ranges(self.bounds[:-1], self.words.counts)] = values
        return stream


class _GroupTokenStream(_TokenStream):
    """A token stream over the distinct pages of one group."""

    def __init__(self, contents: pa.ChunkedArray, ngram_size: int):
        decompress = zstandard.ZstdDecompressor().decompress
        pages = [
            decompress(content).split(b"\n")
            for content in contents.unique().to_pylist()
        ]
        super().__init__([block for page in pages for block in page], ngram_size)
        self.page_count, self.page_of = (
            len(pages),
            segment_ids(sizes_to_bounds([len(page) for page in pages]))[self.block_of],
        )

    def frequent_runs(self, rule: TemplateRule, num_groups: int) -> np.ndarray:
        """Return the hashes of the n-grams that meet the minimum support in this group, using a suffix array."""
        suffixes, prefix_ranks = _sort_suffixes(
            self._padded(self.words.codes + 1), self.run_words
        )
        suffixes = suffixes[
            remaining_in_segment(self.bounds)[suffixes] >= self.run_words
        ]
        intervals = find_segment_bounds(prefix_ranks[suffixes])
        page_counts = self._distinct_pages(
            segment_ids(intervals), suffixes, len(intervals) - 1
        )
        min_pages = min(rule.min_pages, rule.section_min_pages)
        is_frequent = (100 * page_counts >= rule.min_percent * self.page_count) & (
            (page_counts >= min_pages) | (num_groups > 1)
        )
        return self.run_hashes()[suffixes[intervals[:-1][is_frequent]]]

    def holders(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each n-gram in ``sorted_hashes``."""
        hashes = self.run_hashes()[self.starts]
        indices = np.searchsorted(sorted_hashes, hashes) % len(sorted_hashes)
        is_match = sorted_hashes[indices] == hashes
        return self._distinct_pages(
            indices[is_match], self.starts[is_match], len(sorted_hashes)
        )

    def _distinct_pages(
        self, ngram_ids: np.ndarray, positions: np.ndarray, num_ngrams: int
    ) -> np.ndarray:
        ngram_page_keys = np.sort(ngram_ids << 32 | self.page_of[positions])
        return np.bincount(
            ngram_page_keys[find_segment_bounds(ngram_page_keys)[:-1]] >> 32,
            minlength=num_ngrams,
        )


def _sort_suffixes(stream: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling; return the suffix array and prefix ranks.

    Any longer repeat is a chain of overlapping repeats of length ``depth``, so sorting deeper would find nothing more.
    """
    ranks, prefix_length = stream + 1, 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        suffixes = np.argsort(keys)
        ranks[suffixes] = segment_ids(find_segment_bounds(keys[suffixes])) + 1
        prefix_length += step
        if prefix_length >= depth:
            return suffixes, ranks
