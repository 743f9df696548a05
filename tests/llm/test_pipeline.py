"""Tests for the corpus pipeline, where each stage consumes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from callweave.sources.folders import materialize
from tests.compare import collect_tuples
from tests.llm import corpus


def test_every_stage_takes_effect_and_preserves_extra_columns(spark):
    generator = corpus.TextGenerator(12)
    clean_texts = [generator.prose() for _ in range(200)]
    rewrapped = clean_texts[1].replace("\n", " ")
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[2].splitlines()[0]}\n{generator.prose()}",
        rewrapped,
        generator.prose().upper(),
    ]
    sources = (
        ["a", "b", None] * 15
        + ["hot"] * 155
        + ["a"] * (4 + len(corpus.EDGE_CASE_TEXTS))
    )
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, texts + corpus.EDGE_CASE_TEXTS, sources=sources),
        "kept",
        "position",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})

    assert set(stage_outputs[0]) == set(range(203))
    assert set(stage_outputs[1]) == set(range(203)) - {200}
    assert (stage_outputs[1][201].text, stage_outputs[1][201].n_chars) == (
        remaining_text := texts[201].partition("\n")[2],
        len(remaining_text),
    )
    assert set(stage_outputs[2]) == {*range(200), 201}
    # The hot source has weight 101 and fills three more slots before another source is scheduled.
    assert Counter(row.source for row in stage_outputs[3].values()) == {
        "a": 16,
        "b": 15,
        None: 15,
        "hot": 104,
    }
    assert {(row.kept, row.position) for row in stage_outputs[3].values()} == {
        ("mine", "mine")
    }

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, "")
    assert sorted(
        collect_tuples(tokens_df.where("n_tokens > 0 and round_trips"), "doc_id")
    ) == [(n,) for n in sorted(stage_outputs[3])]
    assert corpus.preserves_conflicting_columns(tokens_df)

    sizes = Counter(row.source for row in stage_outputs[3].values())
    running_counts = Counter()
    for index, (position, input_position, source) in enumerate(
        sorted(collect_tuples(tokens_df, "_position", "position", "source"))
    ):
        running_counts[source] += 1
        assert (position, input_position) == (index, "mine")
        assert all(
            abs(running_counts[key] - (index + 1) * sizes[key] / sizes.total()) < 1
            for key in sizes
        )


def test_drops_documents_with_mostly_duplicate_lines(spark):
    generator = corpus.TextGenerator(13)
    original = generator.prose(60)
    short_line = generator.line(12)
    near_duplicate = "\n".join(
        generator.line(12) if n % 8 == 0 else line
        for n, line in enumerate(original.split("\n"))
    )
    texts = [
        original,
        near_duplicate,
        short_line,
        f"{short_line}\n{generator.prose(3)}",
        f"{short_line}\n{generator.prose()}",
    ]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, corpus.documents(spark, texts), ""
    )
    assert sorted(collect_tuples(result_df, "doc_id")) == [(0,), (2,), (4,)]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 9),
        ("line_dedup", 4),
        ("near_dedup", 0),
        ("source_mixing", 0),
        ("bpe_encoding", 0),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(name, dropped, spark):
    generator = corpus.TextGenerator(14)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        generator.prose(3000),
        *[generator.prose()] * 2,
        generator.prose(),
    ]
    ids = [*range(len(texts) - 3), 50, 50, None]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, texts, ids, sources=[None] * len(texts))
    )
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")
    ) == Counter(ids[dropped:])
    assert corpus.preserves_conflicting_columns(result_df)


def test_edge_case_corpus_produces_empty_output(spark, tmp_path):
    corpus.documents(spark, corpus.EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "position",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.isEmpty()
