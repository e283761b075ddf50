"""The steps from raw documents to packed sequences, on a small made-up corpus."""

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint string"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def corpus(spark, folder, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def steps(spark, folder):
    """Documents that each step but the last leaves, and the packed pieces."""
    docs, left = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        left.append((columns, docs.columns, docs.collect()))
    return left


def test_each_step_removes_its_own(spark, scratch_dir):
    rng = random.Random(8)
    clean = [prose(rng, 120) for _ in range(150)]
    toxic = [" ".join(["nitwit", prose(rng, 100), "nitwit"]) for _ in range(100)]  # made-up insults
    texts = clean + toxic + [clean[0]] * 5 + [None, "", "too short"]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "own", f"f{i}") for i, t in enumerate(texts)]
    rows += [(None, clean[1], None, None, None, None, None), rows[2]]
    labels = [(i, None, int(i >= 150)) for i in range(250)] + [(None, 1, 1), (3, None, None)]
    calm, good, single, packed = steps(spark, corpus(spark, scratch_dir, rows, labels))
    for before, after, _ in (calm, good, single):
        assert before == after
    assert {r["doc_id"] for r in calm[2]} == {*range(150), *range(250, 258), None}
    assert {r["doc_id"] for r in good[2]} == {*range(150), *range(250, 255), None}
    assert len(single[2]) == 150 and {r["text"] for r in single[2]} == set(clean)
    assert all(r["n_chars"] == len(r["text"]) for r in single[2])
    assert all((r["kept"], r["fingerprint"]) == ("own", f"f{r['doc_id']}") for r in single[2])
    assert {r["doc_id"] for r in packed[2]} == {r["doc_id"] for r in single[2]}


def test_without_labels_nothing_is_toxic(spark, scratch_dir):
    rng = random.Random(9)
    rows = [(i, prose(rng, 80), "xx", "s", 1, None, None) for i in range(5)]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, corpus(spark, scratch_dir, rows, [])).collect()} == set(range(5))


def test_no_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, corpus(spark, scratch_dir, [], [])).count() == 0
