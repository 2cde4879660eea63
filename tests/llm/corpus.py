"""Small test corpora. All texts are synthetic, including the malformed and toxic ones."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tastegrid.llm.queries import END_ID, TOKENIZER
from tastegrid.llm.tokenizing import tokenizer_path
from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"

INSULTS = ["dimwit", "numbskull", "blockhead", "scoundrel"]

_SYLLABLES = "ba che di fo gu han il jo ka lem mo nu or pi ra sen tu ve wa zo".split()
_WORDS = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "s", "ly")
]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = "key row size count node class item words hash rank length score shard slot rule column_0 _salt".split()


def prose(random: np.random.Generator, words: int) -> str:
    return " ".join(random.choice(_WORDS, words))


def junk(random: np.random.Generator, words: int) -> str:
    """Generate low-quality text: either symbol-heavy prose or a single repeated word."""
    if random.random() < 0.5:
        return "### | ".join(prose(random, words).split())
    return " ".join([prose(random, 1)] * words)


def insert_words(random: np.random.Generator, text: str, new_words: list[str]) -> str:
    words = text.split()
    for word in new_words:
        words.insert(random.integers(len(words)), word)
    return " ".join(words)


def edited(random: np.random.Generator, text: str, num_edits: int) -> str:
    """Replace up to `num_edits` words of the text with random tokens."""
    words = text.split()
    for index in random.integers(len(words), size=num_edits):
        words[index] = f"x{random.integers(10**9)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Two words"),
    (9005, "two\nWORDS "),
    (
        9006,
        "Ünïcode ÉTÉ ΟΔΟΣ 中文 🍕 no\xa0break e \N{COMBINING ACUTE ACCENT} \x00 it's <|endoftext|> 3.14",
    ),
    (9007, "this row comes twice over and over"),
    (9007, "this row comes twice over and over"),
    (9007, "and its id a third time"),
    (None, "a row without any id at all"),
    (-5, prose(np.random.default_rng(0), 30_000)),
    (9008, "long" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in _CONFLICTING_COLUMN_NAMES}
        | {"a.map": create_map(lit(1), lit(2))}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names may collide with an operator's own columns."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    """Tokenize each text in a single call and return its token IDs followed by `END_ID`."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.comparing.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
