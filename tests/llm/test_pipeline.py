"""Every stage of the corpus pipeline on odd rows: nulls, empty and repeated texts, clashing columns, no rows."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(0, 1, 1), (1, 1, 0), (2, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_rows(spark, folder, stage):
    draw = random.Random(3)
    text = "\n".join(" ".join(draw.choice("ba ce di fo gu ka le mi".split()) + draw.choice("xyz") for _ in range(30))
                     for _ in range(4))
    rows = [(0, text, "a"), (1, text, "b"), (1, text, "b"), (2, None, None), (3, "", "c"), (4, "mail ann@example.org", "d")]
    docs = spark.createDataFrame([(*row, row[2], row[2], 5) for row in rows],
                                 "doc_id bigint, text string, _kept string, _cuts string, spans string, n_chars bigint")
    apply = dict(corpus_pipeline.STAGES)[stage]
    kept = apply(spark, docs, folder)
    assert 0 < kept.count() <= len(rows) and apply(spark, docs.limit(0), folder).count() == 0
    if stage != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == docs.columns
        assert all((r.n_chars or 0) in (5, len(r.text or "")) for r in kept.collect())
