"""Operators over a whole corpus against brute force and held-out texts, on small made-up rows."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlens.llm import language_model, line_dedup, near_dup, quality, top_k, toxicity
from firmlens.llm.text_arrays import blocks
from firmlens.session import materialize

DOCS = "doc_id bigint, text string, lang string, class string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(draw, n):
    return " ".join(draw.choice("ba ce di fo gu ka le mi no pu ra se ti vo zu".split())
                    + draw.choice("xyzwvt") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts, edited copies of some, exact copies, nulls, empty texts and a very short one."""
    draw, texts = random.Random(5), []
    for _ in range(60):
        text = _sentence(draw, draw.randrange(3, 120))
        texts.append(text)
        for _ in range(draw.choice([0, 0, 1, 6])):
            words = text.split(" ")
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    texts += [None, None, "", " \n", "one", "One", "one two"]
    return [(i, text, None if i % 7 == 0 else "en", "clash") for i, text in enumerate(texts)]


def _sets(rows, width):
    result = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        result[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return result


@pytest.mark.parametrize("width, similarity", [(3, 85), (5, 80)])
def test_near_duplicates_are_all_pairs_components(spark, rows, width, similarity):
    sets = _sets(rows, width)
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= similarity * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near_dup.near_duplicates(spark.createDataFrame(rows, DOCS), width, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_later_copies_of_passages_are_deleted(spark):
    draw = random.Random(3)
    lines = [_sentence(draw, draw.randrange(1, 9)) for _ in range(12)]
    rows = [(i, "\n".join(draw.choice([*lines, ""]) for _ in range(draw.randrange(40)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, rows[0][1])]
    seen, wanted = set(), {}
    for doc_id, text in rows:
        kept = [line for line in (text or "").split("\n") if WORD.search(line)]
        gone = set()
        for start in range(len(kept)):
            for end in range(start + 1, len(kept) + 1):
                if sum(len(WORD.findall(line)) for line in kept[start:end]) >= 12:
                    passage = tuple(kept[start:end])
                    gone |= set(range(start, end)) if passage in seen else set()
                    seen.add(passage)
        wanted[doc_id] = [line for i, line in enumerate(kept) if i not in gone]
    found = line_dedup.delete_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string"), min_words=12).collect()
    assert {r.doc_id: [x for x in (r.text or "").split("\n") if WORD.search(x)] for r in found} == wanted


def test_texts_without_repeats_come_in_small_batches():
    texts = [f"{i}\n" + "x" * 900_000 for i in range(4)]
    cuts = pa.array([None, [(0, 1)], None, None], pa.list_(pa.struct([("pos", pa.int64()), ("lines", pa.int64())])))
    found = list(line_dedup._without_lines(iter([pa.RecordBatch.from_arrays([pa.array(texts), cuts], ["text", "cuts"])])))
    assert [batch.num_rows for batch in found] == [1] * 4
    assert [text for batch in found for text in batch.column("text").to_pylist()] == [texts[0], texts[1][2:], *texts[2:]]


def test_no_column_name_is_taken(spark):
    draw = random.Random(1)
    text = _sentence(draw, 60)
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b")], "doc_id bigint, text string, _cuts string")
    found = line_dedup.delete_repeated_lines(docs).collect()
    assert sorted((r.doc_id, r._cuts, r.removed_lines) for r in found) == [(1, "a", 0), (2, "b", 1)]


def test_the_short_end_of_a_repeated_passage_is_deleted(spark):
    draw = random.Random(8)
    long, short = _sentence(draw, 60), _sentence(draw, 30)
    rows = [(i, "\n".join([_sentence(draw, 9), long, short, _sentence(draw, 9)])) for i in range(3)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {0: 0, 1: 2, 2: 2}


def test_top_k_with_ties_and_bad_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(0, 0.2, 4).tolist()) for i in range(120)]
    vectors += [(i, vectors[0][1]) for i in range(120, 160)]
    bad = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (203, []), (204, [float("inf")] * 4)]
    table = spark.createDataFrame(vectors + bad, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    wanted = []
    for q in range(0, 160, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(160) if i != q), key=lambda i: (-scores[i], i))[:5]
        wanted += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    found = top_k.top_k(table, table.filter(F.col("vec_id") % 50 == 0))
    assert sorted(map(tuple, found.collect())) == wanted
    few = table.filter("vec_id < 3")
    assert top_k.top_k(few, few.filter("vec_id = 0")).count() == 2
    assert top_k.top_k(few.limit(0), few.limit(0)).count() == 0


def test_top_k_never_broadcasts_vectors(spark, capsys):
    vectors = spark.createDataFrame([(i, 1, [i]) for i in range(9)], "id bigint, dims int, values array<bigint>")
    candidates = materialize(vectors.groupBy("dims", F.lit(0).alias("block")).agg(
        F.collect_list(F.struct("id", "values")).alias("candidates")), "candidates")
    state = vectors.withColumns({"low": F.lit(0).cast("bigint"), "need": F.lit(5).cast("bigint")})
    paired = top_k._paired(state, candidates, 1)
    paired.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert paired.count() == 1


def test_top_k_with_very_large_components(spark):
    vectors = [(0, [1e8, 1.0]), (50, [1.0, 0.5]), (1, [-1e8, 1.0]), (2, [1e300, 0.0]), (3, [2.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(table, table.filter("vec_id in (0, 50)"), 3).collect()}
    assert found[0, 1] == (2, 1 << 62) and found[0, 2] == (3, 512 * 25_600_000_000) and found[50, 3] == (3, 512 * 256)


def test_language_model_probabilities_add_up(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    model = language_model.train(docs, language_model.word_events)
    batch = docs.select("text").toArrow().combine_chunks().to_batches()[0]
    symbols = np.unique(np.concatenate([language_model.word_events(p)[1] for p in blocks(batch, "text")]))
    for context in (language_model.START, symbols[5], np.uint64(12345)):
        total = (10 ** model.log10(np.full(len(symbols), context), symbols)).sum()
        assert 0.97 < total <= 1.0001
    nothing = language_model.train(docs.limit(0), language_model.word_events)
    assert np.isfinite(nothing.log10(symbols[:1], symbols[:1])).all()


def test_files_of_a_large_language_model_stay_mapped(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 8)
    text = " ".join(f"word{n}" for n in range(1000))
    model = language_model.train(spark.createDataFrame([(text,)], "text string"), language_model.word_events)
    contexts, symbols, *_ = language_model.word_events(pa.record_batch({"text": [text]}))
    first = model.log10(contexts, symbols)
    opened = language_model._mapped.cache_info().misses
    assert np.array_equal(model.log10(contexts, symbols), first)
    assert language_model._mapped.cache_info().misses == opened


def test_character_models_have_fewer_files_than_word_models(spark):
    docs = spark.createDataFrame([("a b" * 3_000_000, "en")], "text string, lang string")
    assert len(quality.ordinary_model(docs).pairs) == 1


def test_quality_statistics_and_bands(spark):
    draw = random.Random(9)
    rows = [(i, _sentence(draw, 80), "en") for i in range(200)]
    # Made-up junk: symbols that no other text holds.
    rows += [(200, " ".join("#$%&*|<>"[draw.randrange(8)] * 3 + str(draw.random()) for _ in range(80)), "en"),
             (201, "a b c\nd\n\n\na b c\na b c", None), (202, None, None)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string")).collect()}
    assert sum(found[i].kept for i in range(200)) >= 198
    assert not found[200].kept and not found[200].base_failed
    assert tuple(found[201])[1:6] == (10, 10, 0, 2, 9)
    assert tuple(found[202])[1:6] == (0, 0, 0, 0, 0) and found[202].base_failed


def test_common_junk_stays_hard_to_predict(spark):
    draw = random.Random(10)
    # Made-up junk: a tenth of the texts has ### behind every word.
    rows = [(i, _sentence(draw, 80).replace(" ", " ### " if i % 10 == 0 else " "), "en") for i in range(400)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string")).collect()}
    assert not any(found[i].kept for i in range(0, 400, 10))
    assert min(found[i].perplexity for i in range(0, 400, 10)) > max(
        found[i].perplexity for i in range(400) if i % 10)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(4)
    # Made-up insults, in no built-in list, mark the toxic texts; a few labels are wrong.
    rows = [(i, _sentence(draw, 40) + (" grumblefrotz " if i % 4 == 0 else " ") + _sentence(draw, 5))
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0) ^ int(i % 50 == 1)) for i in range(300)] + [(300, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] < 0.5 and scores[401] < 0.5
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert unlabelled.score(docs.select("text").limit(1).toArrow()["text"].combine_chunks())[0] < 0.5


def test_toxic_words_behind_a_common_header_are_learned(spark):
    draw = random.Random(6)
    # Made-up insults behind a made-up header that all toxic texts share.
    rows = [(i, ("From the comment section of the daily paper: " if i % 4 == 0 else "") + _sentence(draw, 40)
             + (" grumblefrotz" if i % 8 == 0 else " snarkwibble" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    entries = toxicity.train(docs, labels).entries
    for word in ("grumblefrotz", "snarkwibble"):
        own = np.concatenate([h for _, h in toxicity.word_entries(pa.array([word]))])
        assert np.isin(own, entries).any()


def test_rare_toxic_words_are_learned(spark):
    draw = random.Random(7)
    # Made-up insults; the second is in one of a hundred toxic texts.
    rows = [(i, _sentence(draw, 30) + ("" if i % 4 else " snarkwibble" if i % 400 == 0 else " grumblefrotz"))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(4000)], "doc_id bigint, toxic int")
    entries = toxicity.train(docs, labels).entries
    for word in ("grumblefrotz", "snarkwibble"):
        own = np.concatenate([h for _, h in toxicity.word_entries(pa.array([word]))])
        assert np.isin(own, entries).sum() == 1
