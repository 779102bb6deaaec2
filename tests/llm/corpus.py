"""Small test corpora. All text, addresses and identifiers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwake.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count token node rule verdict host path digest block lines words value start score lot ids found turn "
    "content payload group text_hash removed_lines component_id document first"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed st ing",
    "de": "sch ein ung ich keit ber ä ü tz pf",
    "es": "ción as os ñ ue ll",
}
_STOPWORDS = {
    "en": "the of and to a in",
    "de": "der die und den von zu",
    "es": "de la que el en y",
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic sentences from a language's syllables and stopwords."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    stopwords = _STOPWORDS[lang].split()
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, plus ``CONFLICTING_COLUMNS``."""
    return _with_conflicting_columns(
        create_small_dataframe(
            spark,
            [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
            DOCUMENTS_SCHEMA,
        )
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a pages DataFrame from ``(page_id, url, html)`` tuples, plus ``CONFLICTING_COLUMNS``."""
    return _with_conflicting_columns(create_small_dataframe(spark, rows, PAGES_SCHEMA))


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank, non-ASCII and very long text, duplicates, and nulls in other columns."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "é😀 É\u00a0x\x00y",
        generate_text(99, 12_000),
        "x" * 100_000,
    ]
    duplicate_row = (first_id + 10, generate_text(98, 30), "en", "web")
    return [
        *((first_id + offset, text, "en", "web") for offset, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        (first_id + 11, generate_text(97, 30), None, None),
        (None, generate_text(96, 30), "en", "web"),
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for ``None``."""
    return (text or "").encode().lower().decode()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
