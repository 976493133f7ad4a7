"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \x0b\x0c\r",
    "a",
    "It's  they'll\n\n  we'RE 12,345.6 ''s !!'ve   ",
    "naïve café au lait \u0085 x\x1cy\x00z",
    "日本語のテキスト 😀👍🏽 Ωμέγα текст",
    "end <|endoftext|>  <|endoftext|>start",
    "new՘letter꟎'s \U00011de0 7",
    "x" * 3000,
    " " * 700 + "y",
]

# Column names that operators use internally, plus some that require quoting.
CLASHING_COLUMNS = (
    "_block _carried0 _is_row _salt bounds chunk_no content count digest document fingerprint "
    "guess key lot name page parts payload place range rank repeat row run vector a.b".split()
)


def generate_text(
    num_words: int, seed: int = 0, syllables: str = "ka lo mi ne su ra te vo"
) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    suffixes = ["", "", "", "", ",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from id and text tuples, with optional language and source."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def odd_rows() -> list[tuple]:
    """Return rows with edge-case texts, a long text, duplicates, a conflicting id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(12_000)]))
    return [
        *rows,
        rows[5],
        rows[-1],
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_intact(result: DataFrame) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    values = (
        result.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).distinct().collect()
    )
    assert [list(row) for row in values] == [CLASHING_COLUMNS]


def collect_sorted(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
