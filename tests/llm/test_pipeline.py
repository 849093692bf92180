"""The corpus pipeline keeps clean documents and drops, merges or changes the others."""

from __future__ import annotations

import corpus_pipeline
from riskframe.llm import jobs
from tests.llm.rows import prose


def write(spark, folder, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_stages_take_effect(spark, tmp_path):
    # All texts are made up. Every third of the first 90 is toxic by one word.
    texts = [prose(i, 60) + (" snarkle snarkler" if i % 3 == 0 else "") for i in range(90)]
    texts += [prose(91, 80), prose(91, 80), prose(92, 30) + " " + prose(93, 40), "mail jo.doe@example.com " + prose(94, 50), None]
    rows = [(i, text, "en", "src", len(text or "")) for i, text in enumerate(texts)]
    write(spark, tmp_path, "documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    write(spark, tmp_path, "labels", [(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id bigint, quality int, toxic int")
    write(spark, tmp_path, "benchmark", [(1, prose(93, 40))], "item_id bigint, text string")
    docs, kept = jobs.read(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        assert out.columns == docs.columns
        docs = out
        kept.append({r.doc_id for r in docs.collect()})
    clean = {i for i in range(90) if i % 3} | {90, 91, 92, 93, 94}
    assert kept[0] == clean
    assert kept[1] == clean - {91} and kept[2] == kept[3] == clean - {91, 92}
    changed = {r.doc_id: r.text for r in docs.collect() if r.text != texts[r.doc_id]}
    assert list(changed) == [93] and "jo.doe@example" not in changed[93]
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.n_tokens > 0 for r in encoded.collect()} == {i: i != 94 for i in kept[3]}
