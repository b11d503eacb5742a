"""Small synthetic corpora and helpers for the tests."""

import random

SYLLABLES = "ka lo mi ré su tan ver on pe ül zi ba".split()
COMMON_WORDS = "the of and to a in is that it for".split()

# Output and intermediate column names used by the operators, to check that inputs may contain them too.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "others",
    "Kept",
    "n_words",
    "hit_spans",
    "spans",
    "removed_spans",
    "place",
    "_0",
    "a.b",
)


def generate_text(seed, n_words=120):
    """Generate sentences of synthetic words mixed with about one third stop words."""
    rng = random.Random(seed)

    def generate_word():
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(COMMON_WORDS) if rng.random() < 1 / 3 else rare_word

    sentence_lengths = [min(10, n_words - start) for start in range(0, n_words, 10)]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def edited(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents():
    """Return rows covering null, empty, blank and very long texts, duplicate rows, an id with two texts, and null ids."""
    return [
        (-5, None),
        (900, ""),
        (901, " \n\t "),
        (902, generate_text("long", 120_000)),
        *[(903, generate_text("twice"))] * 2,
        (904, generate_text("first version")),
        (904, generate_text("second version")),
        (905, generate_text("second version")),
        (None, generate_text("twice")),
        (None, None),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df, *extra_columns):
    """Add ``CONFLICTING_COLUMN_NAMES`` and ``extra_columns`` to the DataFrame, each set to the literal "mine"."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def normalize_rows(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def normalize_table_rows(df, *columns):
    """Collect the given columns (all by default) and apply :func:`normalize_rows`."""
    return normalize_rows(df.select(*columns or "*").collect())
