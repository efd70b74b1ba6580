"""Synthetic test texts and plain Python reference implementations."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()
COMMON_WORDS = "the of and to a in is that for it".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate sentences from a mix of synthetic and common words."""
    parts, is_sentence_start = [], True
    for _ in range(word_count):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 7, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Randomly replace, insert or delete up to `edit_count` words."""
    words = split_words(text)
    for _ in range(edit_count):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            SYLLABLES, k=rng.randint(0, 1)
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, null and reused IDs, and duplicates."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "É\u00a0é \x00 \x01 a\x01 🙂 字\u2003字 \u0301x <|endoftext|> \x1c\x85"),
        (9007, "x" * 20_000),
        (9008, generate_text(rng, 30_000)),
        (9009, "again " * 3_000),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, generate_text(rng, 55)),
        (9011, "  " + generate_text(rng, 65) + "\n"),
        (None, null_id_text),
        (None, None),
        (-(2**63), null_id_text),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    names = "size count score row text_hash prefix copies label target words start kept a.b".split()
    return df.withColumns({name: lit("extra") for name in names})


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
