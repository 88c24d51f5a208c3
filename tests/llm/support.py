"""Helpers for building small test corpora. All texts, hosts and benchmark items are synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba do fi gu ha jo ke li mo nu pa ri so tu ve wi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and\ttabs\r\n\n end ",
    "!!! ??? ...",
    "12345 67",
    "<s> </s> <unk> <0x0A> a<|endoftext|>b  <|endoftext|> c",
    "▁sign▁▁twice ▁",
    "it's they'll 'quoted' DON'T",
    "Ünïcödé ﬁ İstanbul ẞ é no break  wide \u0085 next",
    "漢字かな交じり文、句読点。😀👩‍👩‍👧 Привет, мир",
    "nul\x00byte\x1f unit",
    "a" * 5000,
    " " * 300 + "x",
]


def generate_text(seed, n_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_unspaced_text(seed, length, first_char="一", alphabet_size=500):
    rng = random.Random(seed)
    return "".join(
        chr(ord(first_char) + rng.randrange(alphabet_size)) for _ in range(length)
    )


def mutate_words(text, seed, n_mutations):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_mutations):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def reference_tokenize(text):
    spaced = re.sub("[ぁ-ゖァ-ヺ一-鿿]", r" \g<0> ", text or "")
    return re.findall(r"[^\W_]+", spaced.lower())


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(3)


def collect_by_doc_id(df, column):
    return {row.doc_id: row[column] for row in df.select("doc_id", column).collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
