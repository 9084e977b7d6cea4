"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo be du fe gi ña ßo".split()

# All column names the operators create, added as extra input columns to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    row key overlap counts kept score features fingerprint bucket point tie rank_no seat size epoch
    position target bytes piece start offset host path rule verdict n_words count token
""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "one"),
    (904, "Ünï ÇÖDÉ 字 😀\u00a0no-break\u2028line\x00nul"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id with"),
    (906, "two different texts"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words interleaved with English stop words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        if index % 4 == 0:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) + "." * (
            index % 11 == 10
        )

    return " ".join(map(generate_word, range(n_words)))


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string").repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]]
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def normalize_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
