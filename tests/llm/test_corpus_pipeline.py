"""Test that every pipeline stage takes effect and handles edge-case rows and empty input."""

import random
from collections import Counter

import corpus_pipeline
from tests.compare import rows
from tests.llm import corpus
from vinledger.runtime import materialize


def test_each_stage_transforms_previous_stage_output(spark, odd_docs):
    rng = random.Random(0)
    footer = corpus.generate_text(1, 15)
    clean = [
        (n, f"{corpus.generate_text(n)}\n{footer}", "en", rng.choice("aab"))
        for n in range(20, 80)
    ]
    words = corpus.generate_text(2, 90).split()
    rewrapped = "\n".join(" ".join(words[n : n + 9]) for n in range(0, 90, 9))
    injected = {
        90: "BUY NOW " * 30,
        91: clean[0][1],
        92: " ".join(words),
        93: rewrapped + " too",
    }
    extra_docs = corpus.documents(
        spark, [*clean, *((*doc, "en", "a") for doc in injected.items())]
    )
    docs = odd_docs.union(corpus.with_conflicting_columns(extra_docs))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(20, 80), 91, 92, 93, 100, 100])
    assert id_counts["quality_rules"] - id_counts["line_dedup"] == Counter([91])
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [20]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter([93, 100])
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert (
        source_counts["web"] == 3
        and abs(source_counts["b"] - 2 * source_counts["a"]) <= 4
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(packed_df) == [] and packed_df.columns[-2:] == ["sequence_id", "offset"]
