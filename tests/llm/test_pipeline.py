"""Each stage of the corpus pipeline on small made-up rows with nulls, copies and ids with two texts."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


WORDS = ["".join(random.Random(i).choices("abcdefghij", k=3 + i % 5)) for i in range(150)]


def prose(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(i, prose(rng, 60), "en", f"s{i % 3}", 1) for i in range(40)]
    near = rows[3][1].upper()
    return rows + [
        (3, prose(rng, 60), "en", "s0", 1), (50, near, "en", "s1", 1), rows[4], rows[4],
        (None, prose(rng, 60), None, None, None), (51, None, None, None, None), (52, "", "en", "s1", 0),
        (53, "mail jo@mail.example " + prose(rng, 40), "en", "s1", 1),  # a made-up address
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


def after(spark, stage, rows, data_dir):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    if stage != "packing":
        assert found.columns == docs.columns
    return found.collect()


def test_quality_rules_keep_well_rated_documents(spark, rows, data_dir):
    left = [tuple(r) for r in after(spark, "quality rules", rows, data_dir)]
    rated = lambda found: sorted(r for r in found if r[0] is not None)
    assert rated(left) == rated(r for r in rows if r[1])


def test_near_copies_keep_every_different_text(spark, rows, data_dir):
    left = [tuple(r) for r in after(spark, "near copies", rows, data_dir)]
    want = set(rows) - {rows[41], (52, "", "en", "s1", 0)}  # near copies of documents 3 and 51
    assert len(left) == len(want) and set(left) == want


def test_personal_data_is_masked_and_the_rest_kept(spark, rows, data_dir):
    left = {(r.doc_id, r.text): r for r in after(spark, "personal data", rows, data_dir)}
    assert {key[1] for key in left if key[0] == 53} == {rows[-1][1].replace("jo@mail.example", "<email>")}
    assert {key for key in left if key[0] != 53} == {r[:2] for r in rows[:-1]}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left.values())


def test_source_mix_repeats_whole_documents(spark, rows, data_dir):
    left = after(spark, "source mix", rows, data_dir)
    assert left and {tuple(r) for r in left} <= set(rows)


def test_packing_keeps_every_token(spark, rows, data_dir):
    left = after(spark, "packing", rows, data_dir)
    assert sum(r.length for r in left) == sum({(r.doc_id, r.doc_tokens, i): r.doc_tokens for i, r in enumerate(left)
                                               if r.start == 0}.values())
    assert {r.doc_id for r in left} == {r[0] for r in rows} and all(len(r.ids) == r.length for r in left)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, data_dir, stage):
    assert after(spark, stage, [], data_dir) == []
