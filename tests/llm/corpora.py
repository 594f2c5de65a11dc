"""Small test corpora. All texts, addresses and insults in them are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.memory import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "sort_id digest row host path rule verdict count copies size lot block spans span first mask "
    "fingerprint node group kept score piece start length ids offset sequence_id terms toxic "
    "rare word patch id rank left right new_text stratum removed_lines a.b x`y"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(seed: int, num_sentences: int = 8) -> str:
    """Generate sentences of random words, unique to the seed, with occasional line breaks."""
    rng = random.Random(seed)

    def generate_sentence() -> str:
        lengths = rng.choices(range(2, 8), k=rng.randint(4, 14))
        words = ("".join(rng.choices("aeinorstlé", k=length)) for length in lengths)
        return " ".join(words).capitalize() + rng.choice([". ", ". ", "! ", ".\n"])

    return "".join(generate_sentence() for _ in range(num_sentences)).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls in each column, ties, duplicates and long texts."""
    return [
        (1, generate_prose(1), "a"),
        (1, generate_prose(1), "a"),
        (2, generate_prose(1), "b"),
        (3, generate_prose(3), None),
        (3, generate_prose(4), "a"),
        (None, generate_prose(5), "b"),
        (None, generate_prose(3), "b"),
        (None, None, None),
        (4, None, "a"),
        (5, "", "a"),
        (6, " \t\n\x0b\x0c\r ", "b"),
        (7, "one", "b"),
        (8, "Two WORDS", ""),
        (
            9,
            "É İ ǅ 🙂 a\u00a0b\u2003 c\x1c \x00 中文。 <b>#1</b> & 50%\r\n\r\nend\n",
            "É",
        ),
        (-10, generate_prose(6, 6000), "a"),
        (2**62, "x" * 20_000 + " " + generate_prose(7), "b"),
        (11, "again and again " * 200, "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = (
        (
            doc_id,
            text,
            text and "en",
            source[0] if source else "a",
            text and len(text) or None,
        )
        for doc_id, text, *source in rows
    )
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashes(frame: DataFrame) -> DataFrame:
    """Add extra columns whose names may conflict with an operator's internal columns."""
    extra = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in frame.columns
    )
    return frame.select("*", *extra)
