"""Detect license statements with ordered signature rules, in one column expression with no Python UDF or shuffle.

A rule's regex runs only on texts that contain all its keywords, so most texts skip all of the hundreds of rules.
Overlapping detections are then resolved: matches nested in a longer match are dropped ("general public license" in
"GNU Lesser General Public License"), and any remaining overlaps are resolved in favour of the higher-priority rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array
from tepalkit.llm.documents import document_key, sanitize_text
from tepalkit.llm.expressions import evaluate_once
from tepalkit.llm.license_rules import MAX_RULE_WORDS, RULES, LicenseRule

_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_FIELDS = "priority int, label string, confidence double, base boolean, pattern string, keywords array<string>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan the full text of each row with ``rules``, ordered from highest to lowest priority.

    Returns the document key, ``n_words``, the unsuppressed ``detections``, all ``base_matches`` (suppressed or not),
    the detections' sorted distinct ``labels``, and their maximum confidence as ``score``. Both match arrays are in text
    order, with zero-based ``first_word`` and ``last_word`` indices, a ``label`` and a ``confidence``.

    The earlier rule takes precedence for identical spans. Null or empty text has no words and scores 0. Duplicate rows
    are preserved, and empty input returns no rows.
    """
    # The Kelvin sign is the only non-ASCII character that lower() would turn into a plain ASCII letter.
    lowered = F.lower(
        F.replace(
            sanitize_text(),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    words = F.array_remove(F.split(lowered, _WORD_SEPARATOR), "")

    def scan(words: Column) -> Column:
        return evaluate_once(
            _find_matches(words, rules),
            lambda matches: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                evaluate_once(
                    _suppress_overlaps(matches, _contains),
                    lambda outermost: _suppress_overlaps(outermost, _outranks),
                ).alias("detections"),
                F.filter(matches, lambda match: match["base"]).alias("base_matches"),
            ),
        )

    # Spark never inlines a generator into downstream expressions, so the text is scanned only once.
    scanned_df = documents.select(
        *document_key(),
        F.inline_outer(F.transform(F.array(words), lambda words: scan(words))),
    )
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("detections.label")),
            "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
        }
    )


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Prefilter the rules by keyword and return all their matches, sorted by start position."""
    records = [
        rule._asdict()
        | {
            "priority": index,
            "pattern": f"(?<![^ ]){rule.pattern}(?![^ ])",
            "keywords": rule.keywords,
        }
        for index, rule in enumerate(rules)
    ]
    rule_array = constant_array(records, f"struct<{_RULE_FIELDS}>")
    keywords = constant_array(
        sorted({keyword for record in records for keyword in record["keywords"]})
    )

    def prefilter_rules(found_keywords: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: F.forall(
                rule["keywords"], lambda word: F.array_contains(found_keywords, word)
            ),
        )

    def apply_rules(candidate_rules: Column) -> Column:
        normalised_text = F.when(F.size(candidate_rules) > 0, F.array_join(words, " "))
        return evaluate_once(
            normalised_text,
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )

    return F.sort_array(
        evaluate_once(
            evaluate_once(F.array_intersect(words, keywords), prefilter_rules),
            apply_rules,
        )
    )


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return the word spans in ``text`` that match ``rule``.

    Spark cannot list regex match positions, so matches are wrapped in < > markers, which never occur in a word, and
    located by those markers.
    """

    def find_indices(words: Column, is_marked: Callable[[Column], Column]) -> Column:
        return F.filter(
            F.transform(words, lambda word, index: F.when(is_marked(word), index)),
            F.isnotnull,
        )

    def build_match(first_word: Column, last_word: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "base")
        )
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    def extract_matches(words: Column) -> Column:
        starts = find_indices(words, lambda word: word.startswith("<"))
        ends = find_indices(words, lambda word: word.endswith(">"))
        return F.zip_with(starts, ends, build_match)

    marked_text = F.regexp_replace(text, rule["pattern"], F.lit("<$0>"))
    return evaluate_once(
        evaluate_once(
            marked_text,
            lambda text: F.split(F.when(text.contains("<"), text).otherwise(""), " "),
        ),
        extract_matches,
    )


def _contains(other: Column, match: Column) -> Column:
    left_margin = match["first_word"] - other["first_word"]
    right_margin = other["last_word"] - match["last_word"]
    return (left_margin >= 0) & (right_margin >= 0) & (left_margin + right_margin > 0)


def _outranks(other: Column, match: Column) -> Column:
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    return overlaps & (other["priority"] < match["priority"])


def _suppress_overlaps(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each of the sorted ``matches`` for which an overlapping match satisfies ``suppresses(other, match)``.

    Overlapping matches start fewer than ``MAX_RULE_WORDS`` words apart, and each rule starts at most one match per
    word. Only a bounded window of neighbours needs checking, so the cost is linear even for a text full of matches.
    """

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            neighbours = F.slice(
                matches, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return ~F.exists(neighbours, lambda other: suppresses(other, match))

        return F.filter(matches, should_keep)

    return evaluate_once(
        F.size(F.array_distinct(matches["priority"])) * MAX_RULE_WORDS, filter_matches
    )
