"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00 nul\x00bytes \x00",
    "İstanbul KELVIN K ÀÉ straße no break next\u0085line unit\x1fseparator",
    "漢字かな交じり文 🙂🙃 👩‍👩‍👧 é",
    "a" * 3000,
    "ab " * 2000,
    "line\r\nline\r\n\r\n  other line  \n",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key row first score count spans size label position words fingerprint component_id _hash _range a.b".split()


def generate_prose(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences and paragraphs with a heavily skewed word frequency distribution."""

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "bdfgklmnps"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2])[0]
        for _ in range(num_words)
    ).rstrip()


def generate_edge_case_rows(seed: int = 1, plain: int = 40) -> list[tuple]:
    """Generate rows covering normal, edge-case and very long text, nulls in every column, and a duplicate ID and row."""
    rng = random.Random(seed)
    texts = (
        [generate_prose(rng, rng.randint(1, 200)) for _ in range(plain)]
        + EDGE_CASE_TEXTS
        + [generate_prose(rng, 30_000)]
    )
    rows = [
        (3 * i - 9, text, rng.choice(["a", "a", "B", "é", "", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        (None, generate_prose(rng, 60), "a"),
        (None, None, None),
        (rows[4][0], generate_prose(rng, 60), "B"),
        rows[5],
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding extra columns to expose name collisions."""
    df = create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None)[:3] for row in rows]
    ).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_sorted_tuples(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as tuples, sorted deterministically for order-independent comparison."""
    return sorted(
        map(tuple, rows.select(*columns).collect() if columns else rows), key=repr
    )
