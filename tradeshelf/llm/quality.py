"""Quality filters based on repetition counts and divergence from per-language profiles.

Each language in the corpus gets a profile of two histograms: character classes and most frequent words. A document is
rejected if either of its own histograms is too far from the profile in Jensen-Shannon distance. This catches symbol
spam, all-caps text, menus and word lists without a separate rule for each.

Profiles are stored in a table, and those of the most frequent languages are broadcast. If that covers every language,
the documents are scanned twice and never shuffled. Any remaining profiles are joined by language, and a third scan
searches them for a match for each text that would otherwise be rejected.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tradeshelf.llm.arrays import (
    coverage_mask,
    segment_ids,
    remaining_in_segment,
    segment_sums,
)
from tradeshelf.llm.batches import (
    add_computed_columns,
    broadcast,
    map_partitions,
    map_rows,
    map_slices,
    slice_batches,
)
from tradeshelf.llm.tables import store, stores_its_result
from tradeshelf.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    pair_codes,
    text_bytes,
    window_codes,
)
from tradeshelf.operators.joins import join_lookup, broadcast_if_small

# Digits are classed with lowercase letters: prose may be full of numbers, and numeric tables fail the word check anyway.
CHARACTER_CLASSES = (
    "plain",
    "upper",
    "uncased",
    "space",
    "pause",
    "emphasis",
    "enclosing",
    "symbol",
)
_PAUSES = ".,;:、。，；：،।"
_EMPHASES = "!?¡¿！？"
_QUOTES = "'\""
_UNICODE_CATEGORY_TO_CLASS = {
    **dict.fromkeys(("Ll", "Nd", "Nl", "No"), "plain"),
    **dict.fromkeys(("Lu", "Lt"), "upper"),
    **dict.fromkeys(("Lo", "Lm", "Mn", "Mc"), "uncased"),
    **dict.fromkeys(("Ps", "Pe", "Pi", "Pf", "Pd"), "enclosing"),
}
_SYMBOL_BYTE_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))

# A document's character class frequencies are quantized to this many steps to compute per-language medians.
_QUANTIZATION_STEPS = 1000
_MAX_BUFFERED_COUNT_ROWS = 2**19
# Longer words are codes or unsegmented text, and would make the profile size unbounded.
_MAX_COMMON_WORD_LENGTH = 64
_PROFILE_SCHEMA = "struct<lang: string, char_shares: array<double>, word_shares: array<double>, words: array<binary>>"


@dataclass(frozen=True)
class QualityRule:
    """Quality thresholds and language profile size limits.

    Small samples give noisy histograms, so a histogram is only checked with at least ``min_chars`` characters or
    ``min_histogram_words`` words, and the squared threshold is raised by ``noise`` times the expected sampling error.
    Every language with at least ``min_reference_docs`` documents gets a profile. The ``max_languages`` most frequent
    are broadcast; this limit bounds memory and never changes which documents are kept.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.3
    noise: float = 3.0
    min_chars: int = 100
    min_histogram_words: int = 50
    common_words: int = 32
    max_languages: int = 200
    min_reference_docs: int = 5


@dataclass(frozen=True)
class LanguageProfiles:
    """Character class and common word frequencies of each broadcast language. The last word bin holds all other words.

    ``word_columns`` holds the ``vocabulary`` indices of each language's words; unused slots point past its end.
    ``others`` holds the ``lang`` and ``reference`` (profile) of the non-broadcast languages, if there are any.
    """

    languages: list[str | None]
    char_shares: np.ndarray
    word_shares: np.ndarray
    word_columns: np.ndarray
    vocabulary: pa.Array
    others: DataFrame | None = None


def fit_language_profiles(
    documents: DataFrame, rule: QualityRule = QualityRule()
) -> LanguageProfiles:
    """Fit a profile for each ``lang``, including null, from every ``text`` with at least ``min_words`` words.

    Character class frequencies are medians over documents, so the profile is robust to outliers. Common words are
    selected by document frequency and stored with their share of the total word count.
    """
    texts = documents.select(_language_key(), "text").toDF("lang", "text")
    schema = "lang string, word binary, char_class int, step int, docs long, words long"
    partial_counts = map_partitions(
        texts, lambda batches: _aggregate_partition_counts(batches, rule), schema
    )
    counts = (
        partial_counts.groupBy("lang", "word", "char_class", "step")
        .sum("docs", "words")
        .toDF(*partial_counts.columns)
    )
    ranked = counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, char_class, step ORDER BY docs DESC, word NULLS FIRST) AS place",
    )
    top_counts = ranked.filter(col("place") <= rule.common_words + 1).groupBy("lang")
    language_counts = top_counts.agg(
        F.max("docs").alias("docs"), collect_list(struct("*")).alias("tallies")
    )
    fitted = map_rows(
        language_counts.filter(col("docs") >= rule.min_reference_docs),
        lambda rows: (
            {
                "docs": row["docs"],
                "reference": _fit_language_profile(row["lang"], row["tallies"], rule),
            }
            for row in rows
        ),
        f"docs long, reference {_PROFILE_SCHEMA}",
    )
    profiles_df = store(
        fitted.select("reference.lang", "docs", "reference"), "language-references"
    )
    top_languages = (
        profiles_df.orderBy(desc("docs"), "lang")
        .limit(rule.max_languages + 1)
        .collect()
    )
    profiles = _build_language_profiles(
        [row.reference.asDict() for row in top_languages[: rule.max_languages]], rule
    )
    if len(top_languages) <= rule.max_languages:
        return profiles
    return replace(
        profiles,
        others=profiles_df.filter(~_is_language_in(profiles.languages)).drop("docs"),
    )


def score_quality(
    documents: DataFrame, profiles: LanguageProfiles, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``, replacing input columns of the same name.

    Words are split on ASCII whitespace. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` are counts, and ``base_failed`` flags a text that is too short or too repetitive.
    ``char_distance`` and ``word_distance`` are measured to ``nearest_lang``. Crawled language labels are often wrong or
    null, so a text is compared with the best match among the broadcast profiles and the profile of its ``lang``. If it
    diverges from those, all remaining profiles are tried before it is rejected.

    If ``lang`` has too few documents for a profile, only the count checks apply. Without a ``lang`` column, every text
    is assumed to be in a language that has a profile.

    Rows are scored independently, including duplicates. Null and empty texts have zero counts and null distances, and
    fail as too short. If there are no profiles, only the count checks apply. Empty input produces empty output.
    """
    shared = broadcast(documents.sparkSession, replace(profiles, others=None))

    def score_batch(texts: pa.Array, language: pa.StructArray) -> dict:
        counts = _compute_text_counts(texts, rule)
        distances = _compute_profile_distances(
            texts, language.field("reference"), shared.value, rule
        )
        rejected = distances["divergent"] & language.field("known").to_numpy(
            zero_copy_only=False
        )
        return {**counts, **distances, "kept": ~counts["base_failed"] & ~rejected}

    added_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
        " kept boolean, nearest_lang string, char_distance double, word_distance double"
    )
    return add_computed_columns(
        _join_language_profile(documents, profiles, shared, rule),
        ["text", "nearest_lang"],
        score_batch,
        added_schema,
    )


def drop_low_quality(
    documents: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Fit profiles on ``documents`` and return the rows that pass :func:`score_quality`, with all columns unchanged."""
    rows = documents.select(struct("*").alias("row"), "text", "lang")
    return (
        score_quality(rows, fit_language_profiles(documents, rule), rule)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between distributions along the last axis."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -np.sum(probs * np.log2(np.where(probs > 0, probs, 1)), axis=-1)

    return np.sqrt(
        np.clip(
            entropy((left + right) / 2) - (entropy(left) + entropy(right)) / 2, 0, 1
        )
    )


def _language_key() -> Column:
    # Language codes are short; truncating longer labels bounds the data collected to the driver.
    return F.left(col("lang").cast("string"), lit(35))


def _is_language_in(languages: list[str | None]) -> Column:
    non_null = [language for language in languages if language is not None]
    return when(isnull("lang"), None in languages).otherwise(col("lang").isin(non_null))


def _join_language_profile(
    documents: DataFrame,
    profiles: LanguageProfiles,
    shared: Broadcast[LanguageProfiles],
    rule: QualityRule,
) -> DataFrame:
    """Set ``nearest_lang`` to a struct of ``known`` (the language has a profile) and an extra ``reference`` to try."""
    has_lang = "lang" in map(str.lower, documents.columns)
    rows = documents.select(
        _language_key() if has_lang else lit(None).cast("string"), struct("*")
    ).toDF("lang", "row")
    has_profile = (
        _is_language_in(profiles.languages) | isnotnull("reference")
        if has_lang
        else lit(True)
    )
    if profiles.others is None:
        rows = rows.withColumn("reference", lit(None).cast(_PROFILE_SCHEMA)).withColumn(
            "known", has_profile
        )
    else:
        rows = join_lookup(rows, broadcast_if_small(profiles.others), ["lang"])
        rows = rows.withColumns({"known": has_profile, "digest": sha2("row.text", 256)})
        candidates = rows.filter("known").select(
            "digest", col("row.text").alias("text"), "reference"
        )
        matches = _other_matches(candidates, profiles.others, shared, rule)
        rows = join_lookup(rows, broadcast_if_small(matches), ["digest"])
        rows = rows.withColumn("reference", coalesce("match", "reference"))
    return rows.select(
        inline(
            array(col("row").withField("nearest_lang", struct("known", "reference")))
        )
    )


@stores_its_result
def _other_matches(
    texts: DataFrame,
    others: DataFrame,
    shared: Broadcast[LanguageProfiles],
    rule: QualityRule,
) -> DataFrame:
    """Find the best ``match`` in ``others`` for texts that fit neither their own nor a broadcast profile.

    Batches of these texts are cross-joined with chunks of ``others`` to bound the size of each comparison. The result
    is keyed by ``digest`` and omits texts that diverge from every profile.
    """

    def collect_unmatched(batch: pa.RecordBatch) -> Iterator[dict]:
        divergent = batch.filter(
            _compute_profile_distances(
                batch["text"], batch["reference"], shared.value, rule
            )["divergent"]
        )
        if len(divergent):
            yield {
                "digests": [divergent["digest"].to_pylist()],
                "texts": [divergent["text"].to_pylist()],
            }

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            nearest = _find_nearest_profile(
                pa.array(pair["texts"], pa.string()),
                _build_language_profiles(pair["part"], rule),
                rule,
            )
            by_language, is_match = {
                profile["lang"]: profile for profile in pair["part"]
            }, ~nearest["divergent"]
            yield {
                "digest": pa.array(pair["digests"]).filter(is_match),
                "misfit": nearest["misfit"][is_match],
                "match": [
                    by_language[language]
                    for language in nearest["nearest_lang"][is_match]
                ],
            }

    text_batches = store(
        map_slices(
            texts, collect_unmatched, "digests array<string>, texts array<string>"
        ),
        "unmatched-texts",
    )
    chunk_id = pmod(
        xxhash64("lang"), lit(others.count() // max(rule.max_languages, 1) + 1)
    )
    profile_chunks = (
        others.groupBy(chunk_id)
        .agg(sort_array(collect_list("reference")).alias("part"))
        .select("part")
    )
    pairs = text_batches.crossJoin(
        broadcast_if_small(store(profile_chunks, "reference-parts"))
    )
    matches = map_partitions(
        pairs, find_matches, f"digest string, misfit double, match {_PROFILE_SCHEMA}"
    )
    return matches.groupBy("digest").agg(
        F.min(struct("misfit", "match"))["match"].alias("match")
    )


def _compute_text_counts(texts: pa.Array, rule: QualityRule) -> dict:
    data, byte_bounds = text_bytes(texts)
    words = Words.split(texts, NOT_SPACE, lower=False)
    starts = np.flatnonzero(remaining_in_segment(words.bounds) >= rule.repeat_window)
    windows = window_codes(
        pair_codes(segment_ids(words.bounds), words.codes), rule.repeat_window
    )[starts]
    starts = starts[np.bincount(windows)[windows] > 1]
    repeat_counts = segment_sums(
        coverage_mask(starts, starts + rule.repeat_window, len(words.codes)),
        words.bounds,
    )
    continuation_bytes = segment_sums(data & 0xC0 == 0x80, byte_bounds)
    lines_per_text = (
        list(filter(bytes.strip, text.tobytes().split(b"\n")))
        for text in np.split(data, byte_bounds[1:-1])
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": segment_sums(_SYMBOL_BYTE_MASK.take(data), byte_bounds),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < rule.min_words)
        | (100 * repeat_counts > rule.max_repeat_percent * words.counts),
    }


def _compute_profile_distances(
    texts: pa.Array,
    row_profiles: pa.StructArray,
    profiles: LanguageProfiles,
    rule: QualityRule,
) -> dict:
    """Compute each text's distances to the nearest of ``profiles`` and its own entry in ``row_profiles``, if any."""
    best = _find_nearest_profile(texts, profiles, rule)
    rows = np.flatnonzero(row_profiles.is_valid().to_numpy(zero_copy_only=False))
    languages = (
        row_profiles.field("lang")
        .take(rows)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    for language in np.unique(languages):
        lang_rows = rows[languages == language]
        candidate = _find_nearest_profile(
            texts.take(lang_rows),
            _build_language_profiles([row_profiles[lang_rows[0]].as_py()], rule),
            rule,
        )
        is_closer = candidate["misfit"] < best["misfit"][lang_rows]
        for name, values in candidate.items():
            best[name][lang_rows[is_closer]] = values[is_closer]
    null_mask = np.isinf(best["misfit"])
    names = "nearest_lang", "char_distance", "word_distance"
    return {
        **{name: pa.array(best[name], mask=null_mask) for name in names},
        "divergent": best["divergent"],
    }


def _find_nearest_profile(
    texts: pa.Array, profiles: LanguageProfiles, rule: QualityRule
) -> dict[str, np.ndarray]:
    """Find each text's profile with the lowest ``misfit``, which is infinite if the text or ``profiles`` is empty."""
    if not profiles.languages:
        defaults = {
            name: np.full(len(texts), np.inf)
            for name in ("misfit", "char_distance", "word_distance")
        }
        return {
            **defaults,
            "nearest_lang": np.full(len(texts), None),
            "divergent": np.zeros(len(texts), bool),
        }
    char_histograms = _compute_character_histograms(texts)
    char_counts = char_histograms.sum(axis=1, keepdims=True)
    char_distances = jensen_shannon(
        (char_histograms / np.maximum(char_counts, 1))[:, None], profiles.char_shares
    )
    words = Words.split(texts, ALPHANUMERIC)
    word_distances = np.column_stack(
        list(
            map(
                jensen_shannon,
                _compute_word_frequencies(words, profiles),
                profiles.word_shares,
            )
        )
    )

    def exceeds_limit(
        distances: np.ndarray,
        limit: float,
        bins: int,
        samples: np.ndarray,
        min_samples: int,
    ) -> np.ndarray:
        sampling_error = (bins - 1) / (8 * np.log(2) * np.maximum(samples, 1))
        return (samples >= min_samples) & (
            distances**2 > limit**2 + rule.noise * sampling_error
        )

    word_counts = words.counts[:, None]
    word_bins = profiles.word_shares.shape[1]
    divergent = exceeds_limit(
        char_distances,
        rule.max_char_distance,
        len(CHARACTER_CLASSES),
        char_counts,
        rule.min_chars,
    )
    divergent |= exceeds_limit(
        word_distances,
        rule.max_word_distance,
        word_bins,
        word_counts,
        rule.min_histogram_words,
    )
    misfit = char_distances + word_distances + 2 * divergent
    nearest = np.argmin(misfit, axis=1)
    best_idx = np.arange(len(texts)), nearest
    return {
        "misfit": np.where(char_counts[:, 0] > 0, misfit[best_idx], np.inf),
        "nearest_lang": np.array(profiles.languages, object)[nearest],
        "char_distance": char_distances[best_idx],
        "word_distance": word_distances[best_idx],
        "divergent": divergent[best_idx],
    }


def _classify_character(code_point: int) -> int:
    character = chr(code_point)
    overrides = {
        "space": character.isspace(),
        "pause": character in _PAUSES,
        "emphasis": character in _EMPHASES,
    }
    by_category = (
        "enclosing"
        if character in _QUOTES
        else _UNICODE_CATEGORY_TO_CLASS.get(unicodedata.category(character))
    )
    return CHARACTER_CLASSES.index(
        next(
            (name for name, matches in overrides.items() if matches),
            by_category or "symbol",
        )
    )


def _compute_character_histograms(texts: pa.Array) -> np.ndarray:
    """Count the characters of each class in each text."""
    code_points = np.frombuffer(
        text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes = np.bincount(code_points)
    present = np.flatnonzero(classes)
    classes[present] = [_classify_character(code_point) for code_point in present]
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    width = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(np.arange(len(texts)) * width, lengths) + classes.take(
        code_points
    )
    return np.bincount(flat_indices, minlength=len(texts) * width).reshape(-1, width)


def _compute_word_frequencies(
    words: Words, profiles: LanguageProfiles
) -> Iterator[np.ndarray]:
    """Yield, per language, each text's relative frequencies of its common words, with a last bin for all others."""
    columns = (
        pc.index_in(words.vocabulary, profiles.vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    rows = segment_ids(words.bounds)[columns >= 0]
    columns = columns[columns >= 0]
    width = profiles.word_shares.shape[1]
    for lang_columns in profiles.word_columns:
        bins = np.full(len(profiles.vocabulary) + 1, width - 1)
        bins[lang_columns] = np.arange(width - 1)
        counts = np.bincount(
            rows * width + bins[columns], minlength=len(words.counts) * width
        ).reshape(-1, width)
        shares = counts[:, :-1] / np.maximum(words.counts, 1)[:, None]
        yield np.column_stack([shares, 1 - shares.sum(axis=1)])


def _aggregate_partition_counts(
    batches: Iterator[pa.RecordBatch], rule: QualityRule
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's counts in bounded memory to reduce the number of rows sent to the JVM."""

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = ["lang", "word", "char_class", "step"]
        groups = pa.concat_tables(tables, promote_options="default").group_by(
            keys, use_threads=False
        )
        sums = groups.aggregate([("docs", "sum"), ("words", "sum")])
        return sums.rename_columns(
            {"docs_sum": "docs", "words_sum": "words"}
        ).to_batches()

    buffer = []
    for batch in slice_batches(batches):
        buffer += _compute_slice_counts(batch["lang"], batch["text"], rule)
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNT_ROWS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _compute_slice_counts(
    languages: pa.Array, texts: pa.Array, rule: QualityRule
) -> list[pa.Table]:
    """Count documents and words by language, by language and quantized class frequency, and by language and word."""
    words = Words.split(texts, ALPHANUMERIC)
    char_histograms = _compute_character_histograms(texts)
    eligible = words.counts >= max(rule.min_words, 1)
    totals = pa.table(
        {
            "lang": languages.filter(eligible),
            "docs": np.ones(eligible.sum(), int),
            "words": words.counts[eligible],
        }
    )

    steps = np.rint(
        _QUANTIZATION_STEPS
        * char_histograms[eligible]
        / char_histograms[eligible].sum(axis=1, keepdims=True)
    ).astype(int)
    rows, classes = (axis.ravel() for axis in np.indices(steps.shape))
    per_class = totals.take(rows).append_column("char_class", pa.array(classes))

    word_rows = segment_ids(words.bounds)
    pairs, counts = np.unique(
        (word_rows << 32 | words.codes)[eligible[word_rows]], return_counts=True
    )
    encoded_langs = languages.dictionary_encode(null_encoding="encode")
    keys = pa.array(
        encoded_langs.indices.to_numpy().astype(np.int64)[pairs >> 32] << 32
        | pairs & 0xFFFFFFFF
    )
    encoded_keys = keys.dictionary_encode()
    keys = encoded_keys.dictionary.to_numpy()
    group_ids = encoded_keys.indices.to_numpy()
    per_word = pa.table(
        {
            "lang": encoded_langs.dictionary.take(keys >> 32),
            "word": words.vocabulary.take(keys & 0xFFFFFFFF).cast(pa.binary()),
            "docs": np.bincount(group_ids),
            "words": np.bincount(group_ids, counts).astype(int),
        }
    )
    is_short = pc.less_equal(
        pc.binary_length(per_word["word"]), _MAX_COMMON_WORD_LENGTH
    )
    return [
        totals,
        per_class.append_column("step", pa.array(steps.ravel())),
        per_word.filter(is_short),
    ]


def _fit_language_profile(
    language: str | None, top_counts: list[dict], rule: QualityRule
) -> dict:
    """Fit one language's profile from its top-ranked counts."""
    step_counts = np.zeros((len(CHARACTER_CLASSES), _QUANTIZATION_STEPS + 1))
    words = []
    word_shares = np.zeros(rule.common_words + 1)
    total_words = max(row["words"] for row in top_counts)
    for row in sorted(top_counts, key=lambda row: row["place"]):
        if row["char_class"] is not None:
            step_counts[row["char_class"], row["step"]] = row["docs"]
        elif row["word"] is not None:
            word_shares[len(words)] = row["words"] / total_words
            words.append(row["word"])
    word_shares[-1] = 1 - word_shares.sum()
    medians = np.argmax(
        2 * step_counts.cumsum(axis=1) >= step_counts.sum(axis=1, keepdims=True), axis=1
    )
    char_shares = medians / max(medians.sum(), 1)
    return {
        "lang": language,
        "char_shares": char_shares,
        "word_shares": word_shares,
        "words": words,
    }


def _build_language_profiles(
    profiles: list[dict], rule: QualityRule
) -> LanguageProfiles:
    vocabulary = sorted(
        {bytes(word) for profile in profiles for word in profile["words"]}
    )
    columns = {word: column for column, word in enumerate(vocabulary)}
    word_columns = np.full((len(profiles), rule.common_words), len(vocabulary))
    for lang_columns, profile in zip(word_columns, profiles):
        lang_columns[: len(profile["words"])] = [
            columns[bytes(word)] for word in profile["words"]
        ]
    shares = (
        np.array([profile[name] for profile in profiles])
        for name in ("char_shares", "word_shares")
    )
    languages = [profile["lang"] for profile in profiles]
    return LanguageProfiles(
        languages, *shares, word_columns, pa.array(vocabulary, pa.large_binary())
    )
