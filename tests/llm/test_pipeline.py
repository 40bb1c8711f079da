"""The corpus pipeline on small tables whose rows are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from wordcast.llm import mixing

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, toxic string, found string, "
          "copies long, n_lines long, severity string, packed string")


def written(spark, folder, texts):
    """A folder with the pipeline's tables; documents also have columns named like those that operators add."""
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "x", "y", 7, 8, "z", "p") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("vile" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"exam{i}" for i in range(12))), (2, None)], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def own_words(i, n=40):
    return " ".join(f"w{i}x{j}" for j in range(n))


def test_every_stage_takes_effect_and_keeps_other_columns(spark, scratch):
    clean = [f"{own_words(i)}\nshared menu" for i in range(30)]
    leak = own_words(50) + " " + " ".join(f"exam{i}" for i in range(12))
    texts = clean + [f"vile insult {own_words(100 + i)}" for i in range(30)] + [clean[0], leak, None, ""]
    folder = written(spark, scratch, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    rows = {r.doc_id: r for r in docs.collect()}
    assert sorted(rows) == [*range(30), 61, 62]
    assert rows[3].text == own_words(3)
    assert rows[61].text.strip() == own_words(50)
    assert all(r.n_chars == len(r.text or "") for r in rows.values())
    assert {(r.toxic, r.found, r.copies, r.n_lines, r.severity, r.packed) for r in rows.values()} == {
        ("x", "y", 7, 8, "z", "p")}
    mixed = mixing.mix(docs).collect()
    assert {r.doc_id for r in mixed} <= set(rows) and {r.copies for r in mixed} == {7}


def test_empty_documents_pass_through(spark, scratch):
    folder = written(spark, scratch, [])
    assert corpus_pipeline.run(spark, folder).collect() == []
