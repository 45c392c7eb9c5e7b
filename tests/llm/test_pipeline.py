from random import Random

import pytest

import corpus_pipeline
from quotemill.llm.queries import read_table
from quotemill.session import materialize
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import DOCUMENTS, build_edge_case_corpus, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_removes_only_targeted_content(spark, awkward_dir):
    rng = Random(1)
    base = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 90)
    benchmark_text = build_edge_case_corpus()[1][3][1]
    injected_texts = {
        1: f"{base}\n{passage}",
        2: "1 2 3",
        3: f"{base}\n{passage} kari",
        4: f"{unique_text}\n{passage}",
        5: passage,
        6: f"{generate_text(rng, 80)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "ka", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = read_table(spark, awkward_dir)
    docs = docs.unionByName(table(DOCUMENTS, rows + rows[:1]), allowMissingColumns=True)
    input_dtypes, ids_by_stage = docs.dtypes, []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, awkward_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in tuples(docs.where("source = 'planted'"), "doc_id")]
        )
    assert ids_by_stage == [[1, 1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4]]
    assert tuples(docs.where("source = 'planted'"), "doc_id", "text", "n_chars") == [
        (1, injected_texts[1], len(injected_texts[1])),
        (4, unique_text, len(unique_text)),
    ]
    first_pieces = pack(spark, docs, awkward_dir).where("start = 0")
    assert tuples(first_pieces, "doc_id") == tuples(docs, "doc_id")


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
