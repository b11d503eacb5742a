"""Recognising licences by their sentences, after German, Manabe and Inoue (ASE 2010), with built-in functions only.

A text is split into sentences, each is normalised and looked up among the known licence sentences, and the resulting
sequence of identifiers is matched against ordered rules. Whole sentences have to agree, so a passing mention of a
licence, or "is not licensed under", grants nothing. Rows are scanned where they lie and nothing is shuffled.
"""

import json
import operator
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    parse_json,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tradeshelf.llm.license_rules import (
    STANDARD_CATALOGUE,
    LicenseCatalogue,
    LicenseRule,
)

UNKNOWN_SENTENCE = "?"
# The longest known sentence fits in this many lines when it is wrapped.
MAX_WRAPPED_LINES = 16

# A sentence ends at a blank line or at punctuation before white space, but not in "v. 2.0" or "; either version".
_SENTENCE_END_PATTERN = (
    r"[.!?;:](?=\s)(?<!\bv\.)(?<!identifier:)(?!\s+either\s)|\n[^\p{L}\p{N}\n]*+\n"
)
# A line may also start a sentence, unless the one before it ends in a negation.
_LINE_END_PATTERN = r"(?<!\bnot|\bnever|n't|\r)\r?\n"

# The steps that bring a lower-case sentence to its normal form. Java and Python read these patterns alike.
_NORMALISATION_RULES = (
    (r"[^a-z0-9]+", " "),
    (r"licence", "license"),
    (r"(?<=gpl)v(?=\d)|\bv(?=\d)|\b(?:the|an?|version|v|terms +of)\b", " "),
    (r" +", " "),
    (r"^ | $", ""),
    (
        r"^(?:this (?:\w+ ){0,2}is )?(?:licensed|released|distributed|published|available) under\b",
        "licensed under",
    ),
    (r"^spdx license identifier\b", "licensed under"),
    (r"^neither name of .{1,200}? nor names\b", "neither name nor names"),
    (r"^(?:\w+ ){1,4}is free software$", "this is free software"),
    (r"^(?:copyright|c|\d{4}) .{0,200}?all rights reserved$", "all rights reserved"),
)


def scan_licenses(
    documents: DataFrame,
    catalogue: LicenseCatalogue = STANDARD_CATALOGUE,
    max_gap: int = 2,
) -> DataFrame:
    """Add what each whole ``text`` says about its licence, replacing input columns of the same names.

    ``license_sentences`` are the identifiers of its known sentences, in order. ``licenses`` are those whose rules
    match, strictest first, where up to ``max_gap`` unknown sentences may stand between two of a rule. ``license`` is
    the first of them and ``license_family`` its family; both are null if there is none.

    Every row is scanned alone, repeated or not. Null and empty texts have empty lists. No rows give no rows.
    """
    identifiers = {
        normalise_sentence(wording): name
        for name, wordings in catalogue.sentences.items()
        for wording in wordings
    }
    family_of = {
        license: family
        for family, licenses in catalogue.families.items()
        for license in licenses
    }
    # A generator evaluates the costly sequence once, however many of the columns below read it.
    sequences = documents.select(
        struct("*").alias("row"),
        explode(array(_identify_sentences(col("text"), identifiers))).alias("sequence"),
    )
    matched = _apply_rules(col("sequence"), catalogue.rules, max_gap)
    found = sequences.withColumn(
        "licenses", array_intersect(lit(list(family_of)), matched)
    )
    strictest = get("licenses", 0)
    row = (
        col("row")
        .withField("license_sentences", array_remove("sequence", UNKNOWN_SENTENCE))
        .withField("licenses", col("licenses"))
        .withField("license", strictest)
        .withField("license_family", try_element_at(_literal_map(family_of), strictest))
    )
    return found.select(inline(array(row)))


def normalise_sentence(sentence: str) -> str:
    """The form in which a sentence of the catalogue is compared."""
    sentence = sentence.lower()
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = re.sub(pattern, replacement, sentence)
    return sentence


def _identify_sentences(text: Column, identifiers: dict[str, str]) -> Column:
    """The identifier of each sentence of a text, or ``UNKNOWN``."""
    known = _literal_map(identifiers)
    cues = _select_prefilter_keywords(identifiers)

    def has_cue(piece: Column) -> Column:
        return reduce(operator.or_, (piece.contains(cue) for cue in cues))

    def look_up(piece: Column) -> Column:
        for pattern, replacement in _NORMALISATION_RULES:
            piece = regexp_replace(piece, pattern, replacement)
        return try_element_at(known, piece)

    def identify(lines: Column) -> Column:
        # A line break may wrap a sentence or end one that has no full stop, so each line is tried both ways.
        def starting_at(line: Column, number: Column) -> Column:
            rest = array_join(F.slice(lines, number + 1, MAX_WRAPPED_LINES), " ")
            readings = array(
                when(size(lines) - number <= MAX_WRAPPED_LINES, rest), line
            )
            return get(
                array_compact(
                    transform(F.filter(array_distinct(readings), has_cue), look_up)
                ),
                0,
            )

        return array_distinct(array_compact(transform(lines, starting_at)))

    def or_unknown(found: Column) -> Column:
        return when(size(found) > 0, found).otherwise(array(lit(UNKNOWN_SENTENCE)))

    def sequence(lowered: Column) -> Column:
        sentences = F.filter(
            split(lowered, _SENTENCE_END_PATTERN),
            lambda sentence: sentence.rlike(r"\p{L}"),
        )
        lines = transform(
            sentences,
            lambda sentence: when(
                has_cue(sentence), split(sentence, _LINE_END_PATTERN)
            ),
        )
        return flatten(transform(transform(lines, identify), or_unknown))

    return flatten(transform(F.filter(array(lower(text)), has_cue), sequence))


def _select_prefilter_keywords(sentences: Iterable[str]) -> list[str]:
    """A few strings of which every known sentence has one however it is written. Other text needs no normalising."""
    cues, left = ["under", "licen"], [
        sentence for sentence in sentences if "licen" not in sentence
    ]
    while left:
        counts = Counter(
            word for sentence in left for word in dict.fromkeys(sentence.split())
        )
        cues.append(
            max(counts, key=lambda word: (len(word) > 5, counts[word], len(word)))
        )
        left = [sentence for sentence in left if cues[-1] not in sentence]
    return cues


def _apply_rules(
    sequence: Column, rules: Iterable[LicenseRule], max_gap: int
) -> Column:
    """The licences of the rules that match, each applied to what the earlier rules left of the sequence."""
    gap = f"(?:<{re.escape(UNKNOWN_SENTENCE)}>){{0,{max_gap}}}"
    table = [
        {
            "license": rule.license,
            "pattern": gap.join(f"<{re.escape(name)}>" for name in rule.sentences),
        }
        for rule in rules
    ]

    def apply(state: Column, rule: Column) -> Column:
        after = struct(
            regexp_replace(state["rest"], rule["pattern"], lit("|")).alias("rest"),
            array_append(state["found"], rule["license"]).alias("found"),
        )
        return when(regexp_like(state["rest"], rule["pattern"]), after).otherwise(state)

    none = array().cast("array<string>")
    start = struct(
        concat(lit("<"), array_join(sequence, "><"), lit(">")).alias("rest"),
        none.alias("found"),
    )
    matched = aggregate(
        _typed_literal(table, "array<struct<license: string, pattern: string>>"),
        start,
        apply,
    )["found"]
    return when(
        exists(sequence, lambda name: name != UNKNOWN_SENTENCE), matched
    ).otherwise(none)


def _literal_map(entries: dict[str, str]) -> Column:
    return _typed_literal(entries, "map<string, string>")


def _typed_literal(value: object, kind: str) -> Column:
    """A nested constant as one expression, which the optimiser folds."""
    return try_variant_get(parse_json(lit(json.dumps(value))), "$", kind)
