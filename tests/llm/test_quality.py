"""Test quality counts against a brute-force implementation, and divergence filtering on synthetic low-quality text."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    normalize_rows,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.quality import (
    QualityRule,
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon,
    score_quality,
)
from tradeshelf.llm.queries import document_quality

UNCASED_TRANSLATION = str.maketrans("abdefhiklmnoprstuvzéü", "אבגדהוזחטיכלמנסעפצקרש")


def to_synthetic_language(seed, text):
    """Translate text into a synthetic language using a seeded permutation of the alphabet."""
    letters = "".join(random.Random(seed).sample(string.ascii_lowercase, 26))
    return text.translate(
        str.maketrans(string.ascii_letters, letters + letters.upper())
    )


def make_labelled_documents(spark, rows):
    """Build a DataFrame from (text, lang, good) tuples, where ``good`` marks rows expected to pass the filter."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, lang string, good boolean"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, generate_text(n), "xx") for n in range(40)]
    rows += [
        (n, generate_text(n).lower().translate(UNCASED_TRANSLATION), None)
        for n in range(40, 60)
    ]
    rows += [(60, None, "xx"), (61, generate_text(61), "rare")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def references(corpus):
    return fit_language_profiles(corpus)


def test_counts_match_brute_force(spark, references):
    window = "a b c d e f g h "
    texts = [
        "x " * 8,
        "x " * 9,
        window * 2 + generate_text(1, 37),
        window * 2 + generate_text(1, 38),
        window,
        window.upper() + window,
    ]
    texts += ["#*$%&|<>@ é\xa0🔥\x1c\x0b\x0cz", "a\na\n\n \n \na\r\n a\na"]
    rows = [*enumerate(texts), *edge_case_documents()]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows).coalesce(1)), references
    )
    column_names = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert normalize_table_rows(scored_df, *column_names) == normalize_rows(
        (n, *brute_force.quality_counts(text)) for n, text in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_divergence_rejects_low_quality_text_and_accepts_prose_in_known_languages(
    spark, references
):
    words = generate_text("new", 400).split()
    expected_by_text = {
        " ".join(words): True,
        " ".join(words[:20]): True,
        " ".join(words).lower().translate(UNCASED_TRANSLATION): True,
        " ".join(words).upper(): False,
        "### ".join(words): False,
        " | ".join(words): False,
        " ".join(word for word in words if len(word) > 5): False,
    }
    scored_rows = sorted(
        score_quality(
            documents(spark, list(enumerate(expected_by_text))), references
        ).collect()
    )
    assert [row.kept for row in scored_rows] == list(expected_by_text.values())
    assert not any(row.base_failed for row in scored_rows)
    assert [row.nearest_lang for row in scored_rows[:3]] == ["xx", "xx", None]


def test_language_profiles_use_all_rows_regardless_of_partitioning(corpus, references):
    assert references.languages == ["xx", None]
    refitted = fit_language_profiles(corpus.repartition(7))
    assert np.array_equal(refitted.word_shares, references.word_shares)
    assert np.array_equal(refitted.char_shares, references.char_shares)
    words = [
        word.strip(".")
        for n in range(40)
        for word in brute_force.ascii_lower(generate_text(n)).split()
    ]
    most_frequent_word = (
        references.vocabulary[references.word_columns[0, 0]].as_py().decode()
    )
    assert references.word_shares[0, 0] == words.count(most_frequent_word) / len(words)
    assert fit_language_profiles(corpus, QualityRule(max_languages=1)).languages == [
        "xx"
    ]


def test_each_of_many_languages_is_scored_against_its_own_profile(spark, tmp_path):
    rows = [
        (to_synthetic_language(n, generate_text(f"{n} {copy}")), f"l{n:03}", True)
        for n in range(230)
        for copy in range(5)
    ]
    rows += [
        (
            to_synthetic_language(n, "### ".join(generate_text(n).split())),
            f"l{n:03}",
            False,
        )
        for n in range(230)
    ]
    input_df = make_labelled_documents(spark, rows)
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    scored_df = document_quality(spark, str(tmp_path)).filter("kept")
    assert normalize_table_rows(
        scored_df, "doc_id", "nearest_lang"
    ) == normalize_table_rows(input_df.filter("good"), "doc_id", "lang")


@pytest.mark.parametrize("max_languages", [0, 1, 200])
def test_filtering_is_independent_of_broadcast_profile_count(spark, max_languages):
    doc_counts = {"xx": 20, "yy": 12, None: 10, "zz": 8}
    rows = [
        (to_synthetic_language(lang or 0, generate_text(n)), lang, True)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (to_synthetic_language("zz", generate_text("mislabelled")), lang, True)
        for lang in ("xx", "xx", "yy", None)
    ]
    rows += [
        (text, lang, False)
        for lang in doc_counts
        for text in (generate_text("shouted").upper(), "", None)
    ]
    input_df = with_conflicting_columns(
        make_labelled_documents(spark, rows),
        "reference",
        "known",
        "digest",
        "nearest_lang",
    )
    filtered_df = drop_low_quality(input_df, QualityRule(max_languages=max_languages))
    assert normalize_table_rows(filtered_df) == normalize_table_rows(
        input_df.filter("good")
    )


def test_rare_language_without_profile_is_filtered_by_counts_only(spark):
    rows = [
        *((generate_text(n), "xx", True) for n in range(10)),
        (generate_text("shouted").upper(), "xx", False),
    ]
    rows += [
        (to_synthetic_language(1, generate_text(n, 400)), "rare", True)
        for n in range(3)
    ]
    rows += [
        (to_synthetic_language(1, text), "rare", False)
        for text in (generate_text(4, 10), generate_text(5, 30) * 4)
    ]
    input_df = make_labelled_documents(
        spark, [*rows, (to_synthetic_language(2, generate_text(6, 400)), None, True)]
    )
    assert normalize_table_rows(drop_low_quality(input_df)) == normalize_table_rows(
        input_df.filter("good")
    )


def test_jensen_shannon_distance():
    distances = jensen_shannon(
        np.array([1.0, 0]), np.array([[1.0, 0], [0, 1.0], [0.5, 0.5]])
    )
    assert distances == pytest.approx([0, 1, 0.5579230])


def test_agreement_with_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = document_quality(spark, data_dir).filter("NOT base_failed")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05


def test_filters_by_counts_only_without_language_profiles(spark):
    input_df = with_conflicting_columns(
        documents(spark, [(1, generate_text(1)), (2, "short"), (3, None)]), "lang"
    )
    assert normalize_table_rows(drop_low_quality(input_df)) == normalize_table_rows(
        input_df.filter("doc_id = 1")
    )
    assert drop_low_quality(input_df.limit(0)).isEmpty()
