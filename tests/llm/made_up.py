"""Synthetic languages and edge-case documents. All text is generated for the tests."""

from random import Random

from pyspark.sql import functions as F

from tests.support import make_df, records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Language code -> (common words, syllables used to generate all other words).
LANGUAGES = {
    "ka": ("ka to ni wa de".split(), "ka ki mo ra shi tsu na no ko yu mi sa".split()),
    "ör": (
        "der und ein zu für".split(),
        "sch ung ör keit ber lich ach pf üt en gr st".split(),
    ),
    "ле": ("и на по за от".split(), "ле ко ра ст ни во да пр ов ен ми ту".split()),
}

LONG_WORD = "x" * 300_000
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "12 + 34 = ?", "\0\x1f  ", "İ😀ß", LONG_WORD]


def generate_words(rng, n, lang="ka"):
    common_words, syllables = LANGUAGES[lang]
    return [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n)
    ]


def as_prose(words):
    """Join words into capitalised sentences of up to nine words each."""
    sentences = [
        " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
    ]
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def prose(seed, n=120, lang="ka"):
    return as_prose(generate_words(Random(seed), n, lang))


def junk(seed, n=120, lang="ka"):
    """Generate low-quality text. The seed selects all caps, symbol runs, a menu or repeated words."""
    words = generate_words(Random(seed), n, lang)
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[:4] for _ in range(n // 4)),
    ][seed % 4]


def make_documents_df(spark, texts, **columns):
    """Build a multi-partition DataFrame of documents with IDs starting at 0.

    Each entry in `columns` supplies one value per text.
    """
    rows = [
        {
            "doc_id": n,
            "text": text,
            **{name: column[n] for name, column in columns.items()},
        }
        for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs_df, *names):
    """Add string columns whose names collide with those an operator creates."""
    return docs_df.withColumns({name: F.lit("clash") for name in names})


def collect_by_doc_id(df):
    rows = records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
