import pytest

import corpus_pipeline
from geopanel.llm import piece_codec, queries
from geopanel.llm.tables import SCHEMAS
from geopanel.session import materialize
from geopanel.sources.store import Store
from tests.llm.corpus import generate_text, add_conflicting_columns, split_words
from tests.support import assert_same_rows, create_df

FOOTER = "Subscribe to our newsletter for more of the same."
TOXIC = set(range(0, 400, 8))


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # The insult is made up for the test.
    texts = {n: generate_text(n, 60) + " snorfwit" * (n in TOXIC) for n in range(400)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(1, 400, 20)}
    texts |= {500: generate_text(500, 3000), 501: generate_text(500, 3000) + " more"}
    texts |= {502: texts[2], 503: None, 504: ""}
    docs = [(n, text, "xx", "abc"[n % 3], len(text or "")) for n, text in texts.items()]
    labels = [(n, 1, int(n in TOXIC)) for n in range(300)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, folder, tmp_path):
    encoded = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_outputs = [
        Store(spark, tmp_path / name).read("docs")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(
        docs.dtypes == create_df(spark, [], SCHEMAS["documents"]).dtypes
        for docs in stage_outputs
    )
    non_toxic, line_deduped, deduped, mixed = (docs.collect() for docs in stage_outputs)

    non_toxic_ids = {*range(400), *range(500, 505)} - TOXIC
    assert all(
        sorted(row.doc_id for row in rows) == sorted(non_toxic_ids)
        for rows in (non_toxic, line_deduped)
    )
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [381]
    assert all(row.n_chars == len(row.text or "") for row in line_deduped)
    assert sorted(row.doc_id for row in deduped) == sorted(
        non_toxic_ids - {501, 502, 504}
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01) and set(
        mixed
    ) <= set(deduped)
    decoded = piece_codec.decode(encoded, queries.load_piece_model())
    assert_same_rows(decoded, [(row.doc_id, row.text or "") for row in mixed])
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).inputFiles()
        == encoded.inputFiles()
    )


def test_stages_handle_nulls_duplicates_and_conflicting_columns(spark, folder):
    rows = [
        (None,) * 5,
        *[(1, generate_text(1, 9), None, None, None)] * 2,
        (2, generate_text(2, 9), "x", "a", 0),
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]), "given", "n_dropped", "score"
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = materialize(stage(spark, docs, folder))
        assert (
            docs.columns == columns and docs.filter("n_dropped != 'clutter'").isEmpty()
        )
    encoded = corpus_pipeline.tokenize(spark, docs, folder)
    assert encoded.filter("round_trip").count() == docs.count() >= 3


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()
