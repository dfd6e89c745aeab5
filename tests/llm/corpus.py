"""Small synthetic test corpora, including low-quality text and corrupted strings."""

import random

from pyspark.sql import DataFrame, SparkSession

from balcao.session import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "word",
    "It's 1,234.50!  DON'T...\n\n<|endoftext|>x<|startoftext|> <|EndOfText|> a</w>",
    "ΟΔΟΣ İstanbul ǅ ﬁn e\u0301 \u0301x \u212b 한\u1112\u1161 日本語。 👩\u200d👩\u200d👧",
    "a\u00a0 b \u00a0c\u2003d\x85e\x1cf\u200bg\u3000 h\x00i \ufeff\ue061",
    "aaaaaaa !!!!!!! " + "ab" * 3000,
]

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def prose(seed: int, length: int) -> list[str]:
    """Generate random words of one to four syllables; short words repeat more than long ones."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]


def paragraphs(seed: int, length: int) -> str:
    """Generate random text with one sentence per line."""
    words = prose(seed, length)
    return "\n".join(
        f"{' '.join(words[n : n + 12]).capitalize()}." for n in range(0, length, 12)
    )


def junk(seed: int, length: int) -> str:
    """Generate low-quality text: symbol-heavy, all caps or a keyword list, chosen by seed."""
    add_noise = ("{}###".format, lambda word: f"{word.upper()}!!", "{} |".format)[
        seed % 3
    ]
    return " ".join(map(add_noise, prose(seed, length)))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, edited = random.Random(seed), list(words)
    for edit_index in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"x{seed}y{edit_index}"] * rng.randint(
            0, 1
        )
    return edited


def documents(
    spark: SparkSession, texts: list[str | None], source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, coalesced to two partitions."""
    rows = [(n, text, "pt", source, len(text or "")) for n, text in enumerate(texts)]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def collect_ordered(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, sorted ascending by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
