"""Substring joins against plain searches, with dictionaries larger than any that a task could scan."""

import random

from firmlens.functions.substrings import containing
from firmlens.operators import industry, panel


def test_equals_plain_search(spark):
    draw = random.Random(2)
    text = lambda n: "".join(draw.choice("ab中国。") for _ in range(n))
    texts = [text(draw.randrange(12)) for _ in range(80)] + [None, ""]
    terms = sorted({text(draw.choice([1, 2, 5])) for _ in range(40)})
    found = containing(spark.createDataFrame([(t,) for t in set(texts)], "t string"), "t",
                       spark.createDataFrame([(t,) for t in terms] + [(None,)], "term string"), "term")
    assert sorted(map(tuple, found.collect())) == sorted(
        (t, term) for t in set(texts) if t is not None for term in terms if term in t)


def test_dictionaries_of_any_size(spark):
    keywords = spark.range(150_000).selectExpr("'22' AS code", "concat('k', id, '.') AS term").unionByName(
        spark.createDataFrame([("333", "k7."), ("1", "abcdef")], "code string, term string"))
    phrases = spark.createDataFrame([("x", 1, "a k7. b"), ("x", 2, "k149999."), ("y", 1, "k150000."), ("y", 2, None)],
                                    "company_id string, piece int, phrase string")
    assert sorted(map(tuple, industry.match_keyword(phrases, keywords).collect())) == [
        ("x", 1, "a k7. b", "333"), ("x", 2, "k149999.", "22")]
    assert [r.phrase for r in industry.unmatched_phrases(phrases.filter("phrase is not null"), keywords).collect()
            ] == ["k150000."]
    cities = spark.range(120_000).selectExpr("concat('c', id, '市') AS city", "'一线' AS tier")
    values = spark.createDataFrame([("a", "c77"), ("b", "c119999市"), ("c", "c120000"), ("d", ""), ("e", None)],
                                   "company_id string, value string")
    assert sorted(map(tuple, panel.match_city(values, cities, "value").collect())) == [
        ("a", "c77", "c77市", "一线"), ("b", "c119999市", "c119999市", "一线")]
