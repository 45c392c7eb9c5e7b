"""Every query and the pipeline on a made-up text of over 4 MiB, whose last words must count."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import corpus_pipeline
from quotemill.llm.__main__ import QUERIES
from tests.llm.corpus import generate_text, write_tables

HUGE = 21


def test_nothing_of_a_huge_text_is_left_out(spark, tokenizer_dir, tmp_path):
    random = Random(9)
    passage = generate_text(random, 60)
    item = generate_text(random, 20)
    text = f"{generate_text(random, 400_000, 'el')} {passage} MIT License {item} {'again ' * 30}"
    n_words = len(text.split())
    n_bytes = len(text.encode())
    docs = [
        (n, generate_text(random, 80) if n else passage, "ka", None, None)
        for n in range(HUGE)
    ]
    docs.append((HUGE, text, "el", None, None))
    labels = [(n, int(n == HUGE), None) for n in range(HUGE + 1)]
    folder = write_tables(tmp_path, docs, [(1, item)], labels)

    def run(query) -> tuple[str, list]:
        rows = query(spark, folder).collect()
        return query.__name__, [row for row in rows if row.doc_id == HUGE]

    with ThreadPoolExecutor(3) as pool:
        rows = dict(pool.map(run, [corpus_pipeline.run, *QUERIES]))
    assert rows.pop("run") == []
    first = {name: own[0] for name, own in rows.items()}
    assert first["token_counts"].n_bytes == n_bytes > 4 << 20
    assert not first["languages"].held_out and first["languages"].lang_pred == "el"
    assert first["quality_scores"].predicted == 1
    assert first["quality_verdicts"].n_words == n_words
    assert first["language_model_scores"].n_tokens == n_words + 1
    assert first["license_labels"].first_word == 400_060
    assert first["periodic_runs"].start == n_words - 30
    assert first["exact_duplicates"].group_size == 1
    assert first["near_duplicates"].n_shingles > 399_000
    assert first["repeated_passages"].n_removed == 60
    assert first["benchmark_overlap"].containment == 1
    assert first["benchmark_neighbours"].item_id == 1
    assert (
        sum(row.length for row in rows["packed_pieces"])
        == first["packed_pieces"].doc_tokens
    )
