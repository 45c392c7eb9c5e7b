"""Detect licence text with a positional inverted index of its rarest words, using only Spark SQL.

Each template is indexed by the words in one key phrase that have the highest inverse document
frequency (IDF) in the corpus, along with their offsets. Each occurrence of an indexed word votes
for the position where the template would start. Only positions on which all of a template's
postings agree are verified against its full text. The index is embedded in the query plan as a
literal, so the scan needs no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import doc_id, fold_case, let, positions, text, words
from quotemill.llm.license_templates import TEMPLATES, Template

POSTINGS_PER_TEMPLATE = 3
# Matches runs of ASCII letters, digits and non-ASCII characters in lowercased text.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_TEMPLATE_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and template `matches`, sorted by position.

    A match contains `template` (an index into `templates`), `label`, `first_word` (zero-based) and
    `score`, which is the template's confidence times the IDF-weighted fraction of its words found
    in the matched region. Matching ignores ASCII case, punctuation and whitespace. Null and empty
    texts have no words and no matches.
    """
    parsed = [_parse_template(template) for template in templates]
    if not parsed or not all(phrases for _, phrases in parsed):
        raise ValueError("give at least one template, and each a key phrase in braces")
    tokenized = docs.select(doc_id(), words(fold_case(text()), _WORD).alias("words"))
    idf = _compute_idf(
        tokenized, sorted({word for tokens, _ in parsed for word in tokens})
    )

    postings, entries = {}, []
    for template_id, (template, (tokens, phrases)) in enumerate(zip(templates, parsed)):
        anchor_phrase = max(
            phrases, key=lambda phrase: sum(idf[tokens[pos]] for pos in phrase)
        )
        offsets = sorted(anchor_phrase, key=lambda pos: -idf[tokens[pos]])[
            :POSTINGS_PER_TEMPLATE
        ]
        for pos in offsets:
            postings.setdefault(tokens[pos], []).append(
                {"template": template_id, "offset": pos}
            )
        entries.append(
            _build_template_entry(template, tokens, phrases, idf)
            | {"n_postings": len(offsets)}
        )

    template_lookup = F.expr(_to_sql_literal(entries))

    def scan_document(doc_words: Column) -> Column:
        candidates = _find_candidate_alignments(doc_words, postings, template_lookup)
        matches = F.array_compact(
            F.transform(
                candidates, lambda c: _verify_match(doc_words, c, template_lookup)
            )
        )
        return F.struct(
            F.size(doc_words).cast("long").alias("n_words"), matches.alias("matches")
        )

    # The generator blocks predicate pushdown, so filtering the result does not repeat the scan.
    return tokenized.select(
        "doc_id", F.inline(F.array(let(F.col("words"), scan_document)))
    )


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's tokens and the token range of each key phrase."""
    tokens, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.wording.translate(_FOLD_CASE))):
        start = len(tokens)
        tokens += _TEMPLATE_WORD.findall(part)
        if i % 2 and len(tokens) > start:
            phrases.append(range(start, len(tokens)))
    return tokens, phrases


def _compute_idf(tokenized: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    # The empty string is never a word, so it serves as a sentinel for counting documents.
    terms = F.array_append(
        F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary))), ""
    )
    doc_freqs = dict(
        tokenized.select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_template_entry(
    template: Template, tokens: list[str], phrases: list[range], idf: dict
) -> dict:
    distinct = sorted(set(tokens))
    scale = template.confidence / sum(idf[word] for word in distinct)
    return {
        "label": template.label,
        "length": len(tokens),
        "slack": template.slack,
        "phrases": [
            f" {' '.join(tokens[pos] for pos in phrase)} " for phrase in phrases
        ],
        "weighted": [{"word": word, "weight": scale * idf[word]} for word in distinct],
    }


def _find_candidate_alignments(
    doc_words: Column, postings: dict, template_lookup: Column
) -> Column:
    """Return the (`start`, `template`) pairs at which all of the template's postings match."""
    index = F.map_from_arrays(
        *(F.expr(_to_sql_literal(list(part))) for part in zip(*postings.items()))
    )
    hits = F.filter(
        positions(F.size(doc_words)), lambda pos: doc_words[pos].isin(list(postings))
    )

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[doc_words[pos]],
            lambda posting: F.struct(
                (pos - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    def filter_fully_matched(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: vote
            == F.get(
                sorted_votes, i + template_lookup[vote["template"]]["n_postings"] - 1
            ),
        )

    return let(
        F.sort_array(F.flatten(F.transform(hits, get_votes))), filter_fully_matched
    )


def _verify_match(
    doc_words: Column, candidate: Column, template_lookup: Column
) -> Column:
    """Return the match for a candidate alignment, or null if a key phrase is missing."""
    template = template_lookup[candidate["template"]]
    start = candidate["start"]
    region_start = F.greatest(start - template["slack"], F.lit(0))
    region_end = start + template["length"] + template["slack"]

    def match_region(region: Column) -> Column:
        padded_text = F.concat(F.lit(" "), F.array_join(region, " "), F.lit(" "))
        matched_words = F.filter(
            template["weighted"], lambda w: F.array_contains(region, w["word"])
        )
        score = F.aggregate(matched_words, F.lit(0.0), lambda acc, w: acc + w["weight"])
        details = F.struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("long").alias("first_word"),
            F.round(score, 9).alias("score"),
        )
        return F.when(
            F.forall(template["phrases"], lambda p: F.contains(padded_text, p)), details
        )

    return let(
        F.slice(doc_words, region_start + 1, region_end - region_start), match_region
    )


def _to_sql_literal(value: dict | list | str | float | int) -> str:
    """Render a possibly nested Python value as a Spark SQL literal."""
    if isinstance(value, dict):
        return f"named_struct({', '.join(f'{k!r}, {_to_sql_literal(v)}' for k, v in value.items())})"
    if isinstance(value, list):
        return f"array({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)
