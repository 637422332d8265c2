"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import create_small_dataframe

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "version",
    "kept",
    "lines",
    "row",
    "score",
    "node",
    "first",
    "words",
    "count",
    "spans",
    "size",
)


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with a few partitions and extra columns that collide with internal column names."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def filter_rows_with_id(rows: Rows) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi tu ren bas é or".split(),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with unique new words."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), min(num_edits, len(parts))):
        parts[index] = f"new{rng.getrandbits(40)}"
    return " ".join(parts)


def edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, a very long text, extreme IDs, a duplicate row and an ID with two texts."""
    rng = random.Random(11)
    duplicate_row = (9004, f"{random_text(rng, 60)}\n\n{random_text(rng, 7)}")
    return [
        (None, random_text(rng, 70)),
        (None, None),
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c\n"),
        (
            9003,
            "\n".join(
                [random_text(rng, 20_000), *(random_text(rng, 12) for _ in range(100))]
            ),
        ),
        duplicate_row,
        duplicate_row,
        (9005, random_text(rng, 55)),
        (9005, random_text(rng, 56)),
        (-(2**63), "ÉTÉ 😀 a\x00b\r\nTwo\twords"),
        (2**63 - 1, "one"),
    ]


def words(text: str) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return text.encode().lower().split()


def word_spans(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(r"[^ \t-\r]+", text)]


def shingles(sequence: Sequence, width: int = 5) -> set[tuple]:
    return {
        tuple(sequence[start : start + width])
        for start in range(max(len(sequence) - width + 1, bool(sequence)))
    }


def jaccard(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size or 1)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
