import random

import corpus_pipeline
from tests.llm.corpus import prose, table, with_conflicting_columns
from txnrisk.runtime import staged

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(0)
    passage = prose(rng, 12)
    boilerplate = "Subscribe to issue {} today"
    texts = {n: prose(rng, 60) for n in range(100)}
    # "zyxxer" is a synthetic toxic term.
    texts |= {n: f"{prose(rng, 60)} zyxxer" for n in range(100, 130)}
    texts |= {
        n: f"{prose(rng, 60)}\n{boilerplate.format(n)}" for n in range(130, 133)
    } | {133: boilerplate.format(1)}
    texts |= {
        140: texts[0],
        141: f"{prose(rng, 30)} {passage}",
        142: None,
        143: "",
        None: prose(rng, 20_000),
    }
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(n, int(n >= 100)) for n in range(130)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = with_conflicting_columns(
        table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA),
        "score",
        "key",
        "n_lines_dropped",
        "rank",
    )
    schema, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 130), [133], [140, 143], [141]]
    ):
        docs, remaining_ids = staged(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids - set(dropped_ids)
        assert docs.dtypes == schema
        assert {doc.doc_id for doc in docs.collect()} == remaining_ids

    texts |= {n: texts[n].partition("\n")[0] for n in (131, 132)}
    assert docs.count() == len(remaining_ids)
    assert all(
        doc.text == texts[doc.doc_id] and doc.n_chars == (doc.text and len(doc.text))
        for doc in docs.collect()
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


def test_end_to_end_drops_long_line_near_duplicate_and_handles_invalid_utf8(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = [prose(rng, 400) for _ in range(8)]
    texts = [
        *(prose(rng, 60) for _ in range(20)),
        "\n".join(lines),
        "\n".join([*lines[:-1], lines[-1] + " indeed"]),
    ]
    # The last row is synthetic Latin-1 text that is not valid UTF-8.
    rows = [*enumerate(text.encode() for text in texts), (30, b"un caf\xe9 noir")]
    docs = table(spark, rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(n, 0) for n, _ in rows], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, texts[3])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {*range(21), 30} - {3}


def test_empty_input_returns_no_sequences(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
