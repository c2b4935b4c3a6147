"""The streaming landing ingest: every valid line exactly once, whatever the batching and restarts."""

from firmlens.operators.cleaning import quarantine_bad_lines, validate_lines
from firmlens.sources.tables import LANDING_LAYOUTS
from firmlens.streaming import ingest


def _line(width, tag):
    return "\t".join(f"{tag}{i}" for i in range(width))


# Made-up landing lines for the test: good lines of every source, lines one field short or long,
# a change line whose date slid into the last field, an empty line, and an unknown folder.
WAVE_ONE = [
    (1, "baseinfo/dt=2017-01-02/part-00000", _line(20, "a")),
    (2, "baseinfo/dt=2017-01-02/part-00000", _line(19, "b")),
    (3, "partner/dt=2017-01-02/part-00001", _line(6, "c")),
    (4, "changeinfo/dt=2017-01-02/part-00000", "k\t地址变更\t旧址\t新址\t2015-03-04"),
    (5, "branches/dt=2017-01-02/part-00002", "k\t分公司"),
]
WAVE_TWO = [
    (6, "branches/dt=2017-01-03/part-00000", "k\t分公司\t多余"),
    (7, "changeinfo/dt=2017-01-03/part-00000", "k\t名称变更\t2016-1-2\t旧名\t新名"),
    (8, "baseinfo/dt=2017-01-03/part-00003", ""),
    (9, "other/dt=2017-01-03/part-00000", _line(20, "d")),
    (10, "partner/dt=2017-01-03/part-00000", _line(7, "e")),
]


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, ingest.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, landing, output):
    query = ingest.start_landing_ingest(spark, landing, output, files_per_batch=1)
    query.awaitTermination()
    assert query.exception() is None


def _expected(spark, rows):
    lines = spark.createDataFrame(rows, ingest.LANDING_SCHEMA)
    expected = {}
    for source, columns in LANDING_LAYOUTS.items():
        for r in validate_lines(lines, source).collect():
            expected[r.line_id] = (source, [r[c] for c in columns])
    return expected, {r.line_id for r in quarantine_bad_lines(lines).collect()}


def test_ingest_survives_restarts_without_loss_or_copies(spark, tmp_path):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "out")
    _deliver(spark, landing, WAVE_ONE)
    _run(spark, landing, output)
    _deliver(spark, landing, WAVE_TWO)
    _run(spark, landing, output)
    _run(spark, landing, output)  # a restart with nothing new adds nothing

    clean = ingest.read_clean_lines(spark, output).collect()
    ids = [r.line_id for r in clean]
    assert len(ids) == len(set(ids))
    expected, rejected = _expected(spark, WAVE_ONE + WAVE_TWO)
    assert {r.line_id: (r.source, list(r.fields)) for r in clean} == expected
    assert set(expected) == {1, 3, 4, 5, 7}
    assert expected[4][1] == ["k", "地址变更", "2015-03-04", "旧址", "新址"]
    quarantined = [r.line_id for r in ingest.read_quarantine(spark, output).collect()]
    assert sorted(quarantined) == sorted(rejected) == [2, 6, 8, 9, 10]
