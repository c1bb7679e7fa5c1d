"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

import random

from tallywire.session import create_small_df

SYLLABLES = {
    "north": "ka ri to mu sen lo ha ki".split(),
    "south": "bré zé gue oi vau dçe ph é".split(),
    "east": "жу да ми ло ва ст ны".split(),
}

# Covers null, empty and blank text, text without letters, non-BMP and combining characters, and a NUL byte.
EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "12 + 34 !", "😀 𝔘x İI é", "nul\x00byte"]

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = "hits lost lines key token score count rows leads s verdict features weight size paths task".split()


def generate_text(seed, num_words, language="north"):
    """Generate random words in the given language, deterministically for each seed."""
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def frame(spark, rows, schema):
    """Build a DataFrame from tuples, coalesced to three partitions, with extra columns operators must preserve."""
    columns = [field.split()[0] for field in schema.split(", ")]
    df = create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS if name not in columns)
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return frame(spark, rows, "doc_id long, text string, lang string")


def with_edge_case_rows(rows):
    """Return the rows plus edge-case texts with new IDs, two duplicates of the first row, and its text with a null ID."""
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS, 9000),
        rows[0],
        rows[0],
        (None, rows[0][1]),
    ]


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def spaced_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace, returning the tokens as bytes."""
    return (text or "").encode().lower().split()
