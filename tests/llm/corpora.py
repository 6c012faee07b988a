"""Small test corpora. All text is synthetic, including the deliberate edge cases."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "an be ci do er fa gü he in jo ka le mo né or pi qu ra st tu".split()
_CONFLICTING_COLUMNS = """
    address block cell component_id cut digest document fingerprint group host key length offset path position rank
    rest row rule salt score spans start token vector verdict version
""".split()


def prose(seed: int, words: int) -> str:
    """Generate text from random pseudo-words, where each short word is far more frequent than each long one."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows covering null, empty, very long and unusual text, and duplicate IDs, texts and rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS\n",
        "It's 1234.50, they'll say:\n\n  'tis <|endoftext|>so<|startoftext|> <|ENDOFTEXT|>",
        "ΟΔΟΣ İstanbul straße ǅ café café 中文没有空格 😀👍🏽 ٣٤ ½",
        "no\xa0break  wide　x \x85 y \x1c z\0nul ́mark �",
        "x" * 5000 + " " + "ab" * 300,
        "again " * 500,
        prose(1, 30_000),
        *[prose(2, 120)] * 2,
    ]
    duplicate_row = (100, prose(3, 80))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, prose(4, 70)),
        (None, prose(5, 90)),
        (-(2**62), prose(6, 60)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))
