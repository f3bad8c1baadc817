"""The corpus pipeline from documents to packed sequences, on small made-up texts."""

import random

import corpus_pipeline
from tickflow.llm.near_duplicates import drop_near_duplicates

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like those that the stages use inside.
EXTRA = "row_number long, rule_counts string, quality_score double, kept boolean, bucket int, row string, number int"


def made_up_rows():
    pick = random.Random(1)
    texts = [" ".join(f"word{pick.randrange(3000)}" for _ in range(80)) for _ in range(40)]
    texts += [texts[0]] * 3 + [f"{texts[1]} more"] + ["too short", None, "", "same words " * 60]
    return [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


def write_tables(spark, folder, labels):
    docs = spark.createDataFrame([(*r, 7, "x", 0.1, False, 3, "r", 9) for r in made_up_rows()], f"{COLUMNS}, {EXTRA}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_without_labels_all_good_documents_are_packed(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40))
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (one, at, length), (other, then, _) in zip(places, places[1:]):
        assert then == (at + length if one == other else 0)


def test_stages_leave_other_columns_alone(spark, tmp_path):
    write_tables(spark, tmp_path, [(i, int(i % 4 > 0), 0) for i in range(0, 40, 2)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.dtypes == docs.dtypes
        assert all(before[r.doc_id] == r for r in left.collect())
    assert drop_near_duplicates(docs.limit(0)).count() == 0
