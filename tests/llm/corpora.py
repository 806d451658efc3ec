"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnlake.session import create_local_df

NULLS_LAST_KEY = float("inf")
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row hash content block part digest hits more score label kept ids id band node component "
    "n_copies in_target payload findings piece position lookup _salt a.b"
).split()


def lower(text: str | None) -> str:
    return (text or "").translate(TO_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    return NULLS_LAST_KEY if doc_id is None else doc_id


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    syllables = ["ta", "ri", "ño", "ße", "lu", "Ken", "漢", "mo"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{n:o}") for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [generate_text(rng, 1)] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[tuple]:
    """Build a corpus of exact duplicates, near-duplicates, shared passages and repetitive texts.

    Includes null, duplicate and extreme IDs.
    """
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.choice([3, 19, 20, 21, 60, 150])) for _ in range(25)
    ]
    passage = generate_text(rng, 30)
    texts = [
        *originals,
        *rng.choices(originals, k=8),
        *(text.upper() for text in originals[:3]),
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(1, 4))
            for _ in range(40)
        ),
        *(
            f"{generate_text(rng, 9)}\n{passage}\t {generate_text(rng, 9)}"
            for _ in range(30)
        ),
        *(generate_text(rng, 80, vocabulary=2) for _ in range(4)),
        *("la " * n for n in (19, 20, 21, 90)),
        *("a" * n for n in (49, 50, 51, 3000)),
        "do re " * 11,
        generate_text(rng, 12_000) + " " + originals[0],
        *[None, None, "", "", " \n\t", "\x00", "  ", "\U0001f600" * 30],
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    duplicate_text = generate_text(rng, 40)
    longest_text = max(originals, key=len)
    return [
        *zip(ids, texts),
        *[(600, duplicate_text)] * 2,
        (600, generate_text(rng, 2) + " " + duplicate_text),
        (600, generate_text(rng, 25)),
        (None, longest_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (2**62, longest_text),
        (-(2**62), passage),
    ]


def documents(spark: SparkSession, rows, clashing: bool = True) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame, with conflicting columns by default."""
    docs = create_local_df(spark, list(rows), "doc_id long, text string").repartition(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_retained_rows(result: DataFrame) -> list[tuple]:
    """Return the retained ``(doc_id, text)`` rows, asserting that other columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return sorted((row[:2] for row in rows), key=repr)
