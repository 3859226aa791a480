"""All stages of the pipeline on odd rows with columns of clashing names."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_rows(spark, scratch, tokenizer_dir):
    # Made-up texts: insults stand for toxic ones, and one document holds a test item.
    item = "Which river runs through the old town of the northern province? The silver river does so since ancient times."
    clean = [f"Report {i} tells of {i * 7} ships that left harbour {i % 13} with grain, timber and {i * 3} barrels of oil." for i in range(150)]
    rude = [f"You stupid idiot number {i}, get lost with your {i * 5} filthy lies and shut up about harbour {i % 13}." for i in range(60)]
    texts = [*clean, *rude, clean[0], f"Before it. {item} After it.", None, "", "word " * 30_000]
    documents = spark.createDataFrame(
        [(i, t, ("web", "books", None)[i % 3], "mine", 0.5, "x") for i, t in enumerate(texts)],
        "doc_id long, text string, source string, toxic string, severity double, grade string")
    folder = os.path.join(scratch, "pipeline")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(150 <= i < 210)) for i in range(210) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns, name
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.where("toxic <> 'mine' or severity <> 0.5 or grade <> 'x'").isEmpty()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert kept[0] == everything - set(range(150, 210))
    assert kept[1] == kept[0] - {210}
    assert kept[2] == kept[1] - {211}
    assert kept[3] <= kept[2] - {212, 213}
    index = corpus_pipeline.write_tokens(spark, docs, folder)
    assert index.count() == docs.count()
