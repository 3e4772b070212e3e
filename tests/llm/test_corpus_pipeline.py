"""The whole text pipeline on the smallest tables: what each stage leaves and how it is packed."""

from __future__ import annotations

import corpus_pipeline
from verselab.sources.tables import table_path


def test_pipeline_packs_what_its_stages_keep(spark, small_dir, monkeypatch):
    kept = []

    def watched(stage):
        def run(spark, docs, sf_dir):
            kept.append(docs)
            return stage(spark, docs, sf_dir)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    documents = spark.read.parquet(table_path(small_dir, "documents"))
    ids = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in kept]
    assert all(docs.columns == documents.columns for docs in kept)
    # documents only ever go; each stage works on what the one before it kept
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert 0 < len(ids[2]) < len(ids[1]) < len(ids[0]) and ids[3] == ids[2]
    # every document of the mix is packed whole, as often as it was taken
    taken = kept[4].groupBy("doc_id").count().collect()
    placed, length = {}, {}
    for p in pieces:
        placed[p.doc_id] = placed.get(p.doc_id, 0) + p.length
        length[p.doc_id] = p.doc_tokens
    assert placed == {r.doc_id: r["count"] * length[r.doc_id] for r in taken}
