"""Helpers for building small test corpora. All words, texts and languages are synthetic."""

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung ein keit lich ach ver zu ü ß".split(),
    "es": "ción que ado ñ mente os ll ó ja rr".split(),
    "el": "και το να πο λυ με σε δεν ος ια".split(),
}
TOXIC_WORDS = ["grumblefoot", "snarfwit", "blockhead", "dimbulb"]

# Names that operators use internally for columns and lambda variables.
CONFLICTING_COLUMN_NAMES = """
    base block bucket budget candidates chunk component_id count digest document draw epoch example features id ids
    kept key label leaf m member n_tokens parts path position predicted repeats row_key score span spans value _salt"""


def build_vocabulary(lang: str = "en") -> list[str]:
    """Return all two- and three-syllable words for a language."""
    return [
        "".join(syllables)
        for length in (2, 3)
        for syllables in product(SYLLABLES[lang], repeat=length)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate random text with sentences averaging ten words."""
    words = rng.choices(build_vocabulary(lang), k=num_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def insert_toxic_words(rng: Random, text: str) -> str:
    """Insert three toxic words close together at a random position in the text."""
    words = text.split()
    start = rng.randrange(len(words))
    for offset in (0, 4, 9):
        words.insert(start + offset, rng.choice(TOXIC_WORDS))
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    df = create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names. Operators must neither read nor modify them."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), F.lit("own")))


def min_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = {row: {row} for row in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [min(ids[member] for member in components[row]) for row in range(len(ids))]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan requires Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
