"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi na pu ta ri so we hu".split(),
    "bb": "sch ung ber ich keit zug pf ört ein tz".split(),
    "cc": "жи во да ре му ла то ни ск ой".split(),
}

# Covers null and blank text, Unicode, unusual whitespace, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "x",
    "!!! ... ???",
    "12345 67",
    "İstanbul ΣΊΣΥΦΟΣ Straße ǅ É é ́",
    "日本語のテキスト、句読点。 😀👍🏽 \U0001e6c0x",
    "no break em\u0085next\x1cfile\x00nul   　end",
    "it's  they'LL   'twas\n\n\n  indented \n",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|><|endoftext",
    "a" * 5000 + " " + "ab" * 3000 + "=" * 2000 + " " * 300,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score _result _findings _digest _class _salt _coded node digest id label key draw line shard"
    " block group component n_hit kept_text class_id kept lang_pred token_ids part toxic"
).split()


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    """Generate deterministic synthetic text with a few sentences per line."""
    rng = random.Random(f"{seed} {language}")
    parts = []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip().capitalize()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a multi-chunk text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join([prose(-1, 2000)] * 200)], first_id)
    )
    return [*rows, (-5, prose(-2)), (-5, prose(-2)), (-5, prose(-3)), (None, prose(-4))]


def make_corpus_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with extra columns to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
