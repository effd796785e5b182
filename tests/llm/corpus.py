"""Small test corpora. All text is synthetic."""

import random

from framelake.llm.queries import TABLE_SCHEMAS

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und das ist zu".split(),
}
SYLLABLES = "ka lo mi ren tu sha vel or bi nes dra pu".split()

# Synthetic edge cases: null, empty and whitespace-only text, non-Latin scripts, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE İstanbul ß     𝔘𝔫𝔦 😀 漢字かな \x00\x1f\x85",
    "a a a a a a a a a a a a\na a a a a a a a a a a a\r\n",
    '<|endoftext|> it\'s "quoted" \\ 100% & more',
]


def words(seed, num_words, lang="en"):
    rng = random.Random(f"{seed}")
    return [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed, num_words=150, lang="en"):
    tokens = words(seed, num_words, lang)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def documents(spark, texts, ids=None, langs=None):
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (i, text, lang, "web", len(text or ""))
        for i, text, lang in zip(ids, texts, langs)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["documents"]).coalesce(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
