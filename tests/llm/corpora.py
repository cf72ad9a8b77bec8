"""Small corpora for the tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni ma mo".split(),
    "br": "brö sch eit ung zer lich pf ach".split(),
    "ou": "eau oi ré que ç ment ier aux".split(),
    "гр": "при вет мир ско го ля на".split(),
}
# Names that the operators use for their intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row count kept digest fingerprint size draw rank offset length score guess features col id payload "
    "sequence_id _route odd.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul ΣΟΦΟΣ. straße",
    "e\u0301 \u0301x no\u00a0break\u3000wide \x1c \x85 nul\x00byte",
    "日本語のテキスト、😀!! it's they'LL 3.14 (a) b). c\"",
    "<|endoftext|> x<|startoftext|>. <|ENDOFTEXT|>",
    "1234 5678",
]


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(2)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(
            spark, "doc_id long, text string, lang string, source string", rows
        ).coalesce(2)
    )


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
