"""Small test corpora. All texts are synthetic, and the unusual ones are intentional edge cases."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.builders import arrow_table, table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    *(
        "version",
        "row",
        "words",
        "content",
        "score",
        "size",
        "spans",
        "matches",
        "shard",
    ),
    *("runs", "found", "digest", "variant", "sha256", "terms", "rank"),
)
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "shi", "no", "ya", "ke"],
    "el": ["ελ", "λη", "νι", "κά", "το", "μα"],
    "br": ["br", "ough", "st", "wh", "ing", "ed", "th", "ly"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "12 345, 6!",
    "a\N{NO-BREAK SPACE}b \x00 c\x1cd \x85 é É \N{KELVIN SIGN} \U0001f600",
    "x" * 3000,
    "la " * 130,
    "la " * 70 + "end",
    "tick tock " * 60,
    "tock tick " * 40,
    "line one\nline one\n\n \n \nline one\r\nline two",
    "It's <|endoftext|> they'll  <|endoftext|><|startoftext|>\n\n",
    "CC-BY cc by cc. (MIT\nlicense) Apache_License GNU general public license2 mit licenseé",
]


def generate_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table("doc_id bigint, text string", enumerate(texts))


def as_bytes(*texts: str) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def build_edge_case_corpus() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return document, benchmark and label rows, each including nulls, ties and duplicates."""
    rng = Random(11)
    items = [generate_text(rng, n) for n in (3, 5, 14, 30, 70)]
    passage = generate_text(rng, 75)
    base_text = generate_text(rng, 120)
    rows = [
        (generate_text(rng, rng.randrange(4, 90), lang), lang)
        for lang in [*SYLLABLES] * 14
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS * 2]
    rows += [(apply_random_edits(rng, base_text, n % 6), "ka") for n in range(24)]
    rows += [
        (f"{generate_text(rng, n)}\n{passage}  {generate_text(rng, 90 - n)}", "ka")
        for n in (0, 40, 90)
    ]
    rows += [
        (f"{generate_text(rng, 50)} {item.upper()}! {generate_text(rng, 9)}", "ka")
        for item in items
    ]
    rows += [(apply_random_edits(rng, items[-1], n), "ka") for n in (2, 3, 4, 6)]
    rows += [(generate_text(rng, 7000), "ka")]
    ids = rng.sample(range(-(2**40), 2**40), len(rows))
    docs = [
        (n, text, lang, None, text and len(text) or None)
        for n, (text, lang) in zip(ids, rows)
    ]
    docs += docs[:3] + docs[-12:-9] + [(docs[5][0], base_text, "ka", "same id", None)]
    docs += [
        (None, text, "ka", None, None)
        for text in (passage, generate_text(rng, 30), None)
    ]
    benchmark = [
        *enumerate(items),
        (4, items[4]),
        (None, items[3]),
        (7, None),
        (8, "?!"),
    ]
    labels = [(row[0], rng.choice([0, 1, None]), None) for row in docs]
    return docs, benchmark, labels


def write_tables(output_dir: Path, docs: list, benchmark: list, labels: list) -> str:
    docs_table = arrow_table(DOCUMENTS, docs)
    for name in CONFLICTING_COLUMNS:
        docs_table = docs_table.append_column(
            name, pa.array([name] * len(docs), pa.string())
        )
    tables = {
        "documents": docs_table,
        "benchmark": arrow_table("item_id bigint, text string", benchmark),
        "labels": arrow_table("doc_id bigint, quality int, toxic int", labels),
    }
    for name, rows in tables.items():
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)
