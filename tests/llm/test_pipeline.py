"""The stages in order, each on what the one before it kept."""

from brute_force import exact_groups, near_groups, overlap, pairs
from support import data_folder

import corpus_pipeline


def test_stages_keep_columns_and_leave_no_copies(spark):
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(3))  # repeated rows
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        docs = kept
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert len({d for d, _ in rows}) == len(rows) > 0
    assert all(size == 1 for _, size, _ in exact_groups(rows).values())
    assert all(root == doc for doc, (_, root) in near_groups(rows, 5, 80).items())
    assert not any(hit for _, hit, _ in overlap(rows, pairs(folder, "benchmark", "item_id"), 10).values())
