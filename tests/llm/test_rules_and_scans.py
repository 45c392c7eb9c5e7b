"""Test the pure Spark SQL operators using synthetic license notices and benchmark items."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.llm import decontamination, quality_rules
from quotemill.llm.license_scan import scan_licenses
from quotemill.llm.license_templates import TEMPLATES, Template
from quotemill.llm.quality_rules import (
    RULES,
    Rule,
    apply_cascade,
    filter_by_rules,
    order_rules,
)
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import documents, generate_text


def test_every_template_matches_its_own_wording():
    wordings = [re.sub("[{}]", "", template.wording).upper() for template in TEMPLATES]
    scanned = scan_licenses(
        documents(f"/* Two words\n * {wording}. */" for wording in wordings)
    )
    for (doc_id, _, matches), template in zip(tuples(scanned), TEMPLATES, strict=True):
        expected = (doc_id, template.label, 2, template.confidence)
        assert expected in [tuple(match.values()) for match in matches]


def test_license_match_allows_variation_only_outside_key_phrases():
    template = Template(
        "it's", "you may {share this teapot} if you {return the lid}", slack=2
    )
    texts = [
        "You may share this teapot, if you return the lid.",
        "share this teapot only if asked to return the lid",
        "You may share this teapot if you keep the lid",
        "You may share teapot this if you return the lid",
        "share this teapot " + "and so on " * 5 + "return the lid",
    ]
    matches = [row[2] for row in tuples(scan_licenses(documents(texts), [template]))]
    assert [len(doc_matches) for doc_matches in matches] == [1, 1, 0, 0, 0]
    assert matches[0][0]["label"] == "it's"
    assert matches[0][0]["score"] == 1 > matches[1][0]["score"] > 0.5
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(texts), [Template("none", "no braces")])


def test_license_scan_matches_brute_force():
    rng = Random(4)
    template_words = "you may share this if kind".split()
    template = Template("tea", "you may {share this} if kind", slack=1)
    texts = [
        rng.choices([*template_words, "or"], k=rng.randrange(25)) for _ in range(150)
    ]
    idf = {
        word: 1 + math.log(151 / (1 + sum(word in text for text in texts)))
        for word in template_words
    }
    expected = []
    for doc_id, words in enumerate(texts):
        for pos in (
            pos
            for pos in range(len(words))
            if words[pos : pos + 2] == ["share", "this"]
        ):
            matched_words = set(words[max(pos - 3, 0) : pos + 5]) & set(template_words)
            coverage = sum(map(idf.get, matched_words)) / sum(idf.values())
            expected.append(
                (doc_id, max(pos - 2, 0), pytest.approx(template.confidence * coverage))
            )
    scanned = scan_licenses(documents(map(" ".join, texts)), [template])
    actual = [
        (n, m["first_word"], m["score"])
        for n, _, matches in tuples(scanned)
        for m in matches
    ]
    assert len(expected) > 20 and actual == expected


def test_filtering_on_matches_does_not_repeat_regex_scan(spark, tmp_path):
    documents(["some words " * 20_000 + "MIT License"]).write.parquet(
        str(tmp_path / "docs")
    )
    matched_docs = scan_licenses(spark.read.parquet(str(tmp_path / "docs"))).where(
        "size(matches) > 0"
    )
    plan = matched_docs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert matched_docs.first().matches[0].first_word == 40_000


def test_each_rule_rejects_its_target_quality_issue():
    words = generate_text(Random(1), 60).split()
    clean = " ".join(words)
    bad_text_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_passages": f"{clean} {' '.join(words[:8])}",
        "repeated_lines": f"{clean}\nmenu\nmenu\nmenu\nmenu",
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "shouting": clean.upper(),
        "numbers": " ".join(map(str, range(100, 160))),
        "cut_off_lines": "...\n".join(words),
        "tiny_words": " ".join("abcdefghijklmnop"),
        "endless_words": " ".join(word * 9 for word in words),
    }
    docs = documents([clean, *bad_text_by_rule.values()])
    assert [name for _, name in tuples(apply_cascade(docs, RULES))] == [
        None,
        *bad_text_by_rule,
    ]
    assert tuples(filter_by_rules(docs.withColumn("words", F.lit(1)))) == [
        (0, clean, 1)
    ]


def test_quality_filter_matches_reference_implementation():
    def passes_rules(text: str) -> bool:
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        n_words, n_chars = len(words), len("".join(words))
        windows = [tuple(words[pos : pos + 5]) for pos in range(n_words - 4)]
        duplicate_starts = [
            pos for pos, window in enumerate(windows) if windows.count(window) > 1
        ]
        ratio_checks = [
            (len({pos + i for pos in duplicate_starts for i in range(5)}), 20, n_words),
            (len(lines) - len(set(lines)), 50, len(lines)),
            (sum(a == b for a, b in zip(words, words[1:])), 30, n_words),
            (sum(map(text.count, "#*$%&|<>")), 25, n_words),
            (sum(map(str.isupper, text)), 50, n_chars),
            (sum(map(str.isdigit, text)), 50, n_chars),
            (sum(line.endswith(("...", "…")) for line in lines), 30, len(lines)),
        ]
        within_limits = all(
            100 * count <= percent * total for count, percent, total in ratio_checks
        )
        return (
            n_words >= 10 and 2 * n_words <= n_chars <= 15 * n_words and within_limits
        )

    rng, texts = Random(3), []
    noise_tokens = [
        "#",
        "LOUDLY",
        "1234567",
        "a",
        "w" * 60,
        "…\n",
        "\nmenu\n",
        "so so",
        "go on and on, x",
    ]
    for noise in noise_tokens * 30:
        words, noise_rate = (
            generate_text(rng, rng.randrange(5, 40)).split(),
            rng.random() * 0.7,
        )
        texts.append(
            " ".join(noise if rng.random() < noise_rate else word for word in words)
        )
    expected = [(doc_id,) for doc_id, text in enumerate(texts) if passes_rules(text)]
    assert 50 < len(expected) < 220
    assert tuples(filter_by_rules(documents(texts)), "doc_id") == expected


def test_cascade_short_circuits_on_rejected_rows(monkeypatch):
    def raise_on_short_text(content, _):
        return F.when(content == "short", F.raise_error("evaluated")).otherwise(0)

    monkeypatch.setitem(quality_rules.MEASURES, "fussy", raise_on_short_text)
    rules = [quality_rules.TOO_SHORT, Rule("fussy", "fussy", above=0)]
    docs = documents(["short", "long " * 10]).repartition(1)
    assert tuples(apply_cascade(docs, rules)) == [(0, "too_short"), (1, None)]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [
        Rule(name, "n_words", above=0)
        for name in ("slow", "twin", "best", "other", "idle")
    ]
    outcomes = [
        ([1, 1, 1, 0, 0], 50),
        ([1, 0, 0, 1, 0], 10),
        ([1, 0, 0, 0, 0], 20),
        ([0] * 5, 20),
    ]
    plan = order_rules(rules, [100, 1.1, 1, 2, 0.1], outcomes)
    assert [(step.rule.name, step.rejected) for step in plan] == [
        ("best", 0.5),
        ("other", 0.2),
        ("slow", 0.5),
        ("idle", 0),
        ("twin", 0),
    ]


def test_rules_using_only_reported_measures_run_first_in_original_order():
    docs = documents([generate_text(Random(1), 60).upper()] * 20)
    plan = quality_rules.plan_cascade(docs, report=["n_words", "word_chars"])
    zero_cost_steps = [
        (name, 0) for name in ("too_short", "tiny_words", "endless_words")
    ]
    assert [(step.rule.name, step.seconds) for step in plan[:3]] == zero_cost_steps
    assert (plan[3].rule.name, plan[3].rejected) == ("shouting", 1)


def test_prompt_shared_by_all_items_generates_no_candidates():
    prompt = " ".join(f"prompt{n}" for n in range(16))
    items = [
        (n, f"{prompt} a{n} b{n} c{n} d{n}" + f" e{n}" * (n % 3)) for n in range(300)
    ]
    docs = documents(
        [items[7][1], *(f"{prompt} and clean words {n}" for n in range(300))]
    )
    signatures = decontamination._build_signatures(
        table("item_id bigint, text string", items), 5, 80
    )
    assert tuples(
        decontamination._find_candidates(docs, signatures, [5], True), "doc_id"
    ) == [(0,)]


def test_finds_items_at_containment_threshold_without_broadcast(monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    rng = Random(2)
    items = [[f"item{n}word{i}" for i in range(5 * n + 4)] for n in range(1, 41)]
    # Dropping n words from one end leaves exactly 80% of item n's shingles.
    excerpts = [
        item[n + extra :] for n, item in enumerate(items, 1) for extra in (0, 1)
    ]
    docs = documents(
        f"{generate_text(rng, 300)} {' '.join(excerpt)}" for excerpt in excerpts
    )
    benchmark = table("item_id bigint, text string", enumerate(map(" ".join, items)))
    actual = tuples(decontamination.find_contamination(docs, benchmark))
    assert actual == [
        (doc_id, [] if doc_id % 2 else [{"item_id": doc_id // 2, "containment": 0.8}])
        for doc_id in range(80)
    ]


def test_duplicate_items_share_one_signature_and_are_all_reported():
    question = "which of these seven teapots has lost its lid"
    items = [(n, question.upper() + "?" * n) for n in range(30)]
    benchmark = table("item_id bigint, text string", items + items[:3])
    rows = [(1, f"Tell me: {question}")] * 2 + [
        (1, "clean"),
        (None, question),
        (None, None),
    ]
    docs = table("doc_id bigint, text string", rows)
    assert decontamination._build_signatures(benchmark, 5, 80).count() == 1
    matches = decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "matches.item_id"
    )
    all_item_ids = tuple(range(30))
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in matches.collect()
    ) == Counter(
        [
            (1, all_item_ids),
            (1, all_item_ids),
            (1, ()),
            (None, all_item_ids),
            (None, ()),
        ]
    )
    clean_rows = decontamination.decontaminate(docs, benchmark).collect()
    assert Counter(map(tuple, clean_rows)) == Counter([(1, "clean"), (None, None)])
