"""Small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.runtime import local_frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
STOP_WORDS = "the of and to a in".split()

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    text_hash document label score keep kept count rank leader fingerprint component_id rejected contaminated overlap
    stream size start slot position block epoch terms fit trial host path good key0 node digest segment first
    n_words labels _salt _salts _key_hash _right_doc_id _id _part
""".split()


def generate_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3 and syllables is SYLLABLES
            else rare_word
        )

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


VERY_LONG_TEXT = generate_text(Random(99), 200_000)
EDGE_CASE_CHARACTERS = "Ünï İß \N{KELVIN SIGN} \U0001f33c 日本語 e\u0301\u00a0\0"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "12 34",
    "x",
    EDGE_CASE_CHARACTERS,
    "y" * 70_000,
    VERY_LONG_TEXT,
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = local_frame(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame. Omitted ``lang`` and ``source`` values default to null."""
    return table(
        spark, [(*row, *[None] * (4 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering every edge-case text, a duplicate row, a duplicate ID and a null ID."""
    duplicates = [
        (first_id - 1, "said twice"),
        (first_id - 1, "said twice"),
        (first_id - 1, "same id, other words"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicates,
        (None, "a text without an id"),
    ]


def connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
