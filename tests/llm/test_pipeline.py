"""The corpus pipeline and its duplicate stages keep every text once, whatever the ids are."""

import corpus_pipeline

BIG = (1 << 53) + 1
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("dan", "fir", "gos", "pel", "vun", "zab")]


def story(seed):
    """A made-up text whose word order depends on ``seed``."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] for i in range(80))


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", 1) for i, text in rows], SCHEMA).repartition(3)


def kept(frame):
    assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=repr)


def test_copies_are_judged_row_by_row(spark):
    rows = [(5, "first text"), (5, "second text"), (9, "First Text"), (9, "first text"), (None, "third text"), (None, "third text"),
            (None, "second text"), (BIG, "fourth text"), (BIG - 1, "fourth text"), (7, None), (8, "")]
    found = kept(corpus_pipeline.drop_copies(spark, docs(spark, rows), ""))
    assert [i for i, text in found if text and text.lower() == "first text"] == [9]
    assert len(found) == 5
    assert (5, "second text") in found and (None, "third text") in found and (BIG, "fourth text") in found and (8, "") in found


def test_near_copies_are_judged_row_by_row(spark):
    rows = [(5, story(1)), (5, story(2)), (3, story(1)), (None, story(2)), (None, story(4)), (BIG, story(5)), (BIG + 2, story(5))]
    found = kept(corpus_pipeline.drop_near_copies(spark, docs(spark, rows), ""))
    assert found == sorted([(3, story(1)), (5, story(2)), (None, story(4)), (BIG, story(5))], key=repr)


def test_whole_pipeline(spark, tmp_dir):
    passage = " ".join(f"question{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(i, story(i)) for i in range(6)] + [(20, story(0).upper()), (21, passage + " and more"), (22, None), (23, " 123 ")]
    docs(spark, rows).write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 20}
    assert all(r.restored and r.n_tokens == len(r.ids) > 0 for r in found.values())


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs(spark, []).write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
