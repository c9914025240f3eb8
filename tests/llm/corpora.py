"""Small test corpora. All text is synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hailgrid.schemas import LONG, STRING, make_schema
from tests.support import make_df

DOCUMENT_SCHEMA = make_schema(doc_id=LONG, text=STRING)
LABELLED_DOCUMENT_SCHEMA = make_schema(DOCUMENT_SCHEMA, lang=STRING)
ITEM_SCHEMA = make_schema(item_id=LONG, text=STRING)

SYLLABLES = {
    "north": ["ka", "ri", "sk", "öl", "vik", "and"],
    "south": ["la", "mí", "ño", "ra", "que", "and"],
    "east": ["да", "ни", "ко", "вет", "ра"],
}

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'sStrevmld1٣.!éΣ́漢😀\x00",
    "<|endoftext|>",
    " the",
    "aa",
    "'ll",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    max_size=6,
)


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long text; null, negative and duplicate IDs; and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(70_000, 4)),
        (5, "x" * 20_000),
        (6, "It's  12°, we'll\r\n\r\ngo <|endoftext|> ΟΔΟΣ é 漢字 😀\x00"),
        (7, generate_text(60, 7)),
        (7, generate_text(60, 7)),
        (7, generate_text(60, 8)),
        (None, generate_text(60, 9)),
        (None, None),
        (-8, "One"),
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA) -> DataFrame:
    return make_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """doc doc_order text_hash n_tokens ids decoded fingerprint member first count size score spans mentions
        anchors part origin segment term share shard list calls call message json _salt""".split()
    return df.withColumns({name: lit("theirs") for name in column_names})


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
