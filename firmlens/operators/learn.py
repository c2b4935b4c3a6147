"""A learned industry classifier: the declared industry code from the business-scope text.

The dictionary classifier already gives every scope phrase at most one code, so a firm's scope
yields a small set of candidate codes. A logistic-regression model learns which candidate a firm
declares, from how the candidate shows up in the scope: how many phrases carry it, its share of the
classified phrases, whether it is the most frequent one, how early it first appears, and how often
firms declare it. Each firm gets its best-scoring candidate, with the model's probability as score.

Firms whose scope yields no candidate fall back to a multinomial naive Bayes model on the
characters of their scope (Chinese text has no word boundaries, and single characters carry the
product words).

Training uses firms that declare a 4-character code of the taxonomy; ids ending in 'f' are held out
of training and scored too, which measures accuracy on firms the models never saw.

Everything runs in Spark ML. Candidate rows are a few per firm and are scored row by row; the best
candidate per firm is a ``max_by`` aggregation that combines partially on the map side. Hashing
keeps the fallback's feature space fixed whatever the vocabulary, and naive Bayes trains in one
aggregation pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.session import materialize

HELD_OUT_SUFFIX = "f"
FALLBACK_FEATURES = 1 << 16
CANDIDATE_FEATURES = ["phrases", "share", "is_top", "is_first", "first_rank", "log_prior",
                      "log_phrases"]


def _is_held_out(col: str = "company_id"):
    return F.col(col).endswith(HELD_OUT_SUFFIX)


def _four_char_codes(codes: DataFrame) -> DataFrame:
    return codes.filter(F.char_length("code") == 4).select("code").distinct()


def _declared(firms: DataFrame, codes: DataFrame) -> DataFrame:
    """One declared 4-character taxonomy code per company id (the smallest if several)."""
    valid = _four_char_codes(codes).withColumnRenamed("code", "industry_code")
    return (firms.join(valid, "industry_code")
            .groupBy("company_id").agg(F.min("industry_code").alias("label_code")))


def _targets(firms: DataFrame) -> DataFrame:
    """Ids that declare no code ('' , '-' or NULL), and the held-out ids."""
    return (firms.filter(F.col("industry_code").isNull()
                         | F.col("industry_code").isin("", "-") | _is_held_out())
            .select("company_id").distinct())


def candidate_rows(classified: DataFrame, codes: DataFrame, prior: DataFrame) -> DataFrame:
    """(company_id, code, features...) for each 4-character code a firm's phrases classify to.

    ``prior`` holds (code, log_prior), the log share of training firms declaring each code.
    """
    # All phrases of a firm are brought together once; the counts below need no further shuffle.
    phrases = (classified.join(_four_char_codes(codes), "code")
               .select("company_id", "piece", "phrase", "code").repartition("company_id").distinct())
    per_code = phrases.groupBy("company_id", "code").agg(
        F.count(F.lit(1)).alias("phrases"), F.min("piece").alias("first_piece"))
    per_firm = per_code.groupBy("company_id").agg(
        F.sum("phrases").alias("classified"), F.max("phrases").alias("most"),
        F.min("first_piece").alias("earliest"),
        F.sort_array(F.collect_list("first_piece")).alias("firsts"))
    floor = prior.agg(F.min("log_prior")).first()[0] or 0.0
    return (per_code.join(per_firm, "company_id")
            .join(prior, "code", "left")
            .select(
                "company_id", "code",
                F.col("phrases").cast("double").alias("phrases"),
                (F.col("phrases") / F.col("classified")).alias("share"),
                (F.col("phrases") == F.col("most")).cast("double").alias("is_top"),
                (F.col("first_piece") == F.col("earliest")).cast("double").alias("is_first"),
                F.array_position("firsts", F.col("first_piece")).cast("double").alias("first_rank"),
                F.coalesce("log_prior", F.lit(floor - 1.0)).alias("log_prior"),
                F.log1p("phrases").alias("log_phrases")))


def code_prior(labelled: DataFrame) -> DataFrame:
    """(code, log_prior): log share of training firms that declare each code."""
    total = labelled.count()
    counts = labelled.groupBy(F.col("label_code").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("code", F.log(F.col("n") / F.lit(max(total, 1))).alias("log_prior"))


def _char_text(firms: DataFrame) -> DataFrame:
    """Per company id: the characters of all its distinct scopes, punctuation and spaces dropped."""
    scopes = (firms.filter(F.col("scope").isNotNull())
              .groupBy("company_id")
              .agg(F.array_join(F.sort_array(F.collect_set("scope")), "；").alias("_text")))
    chars = F.filter(F.split(F.regexp_replace("_text", r"[\s；;，,。、：:（）()]+", ""), ""),
                     lambda c: c != "")
    return scopes.select("company_id", chars.alias("chars"))


def _fallback_predictions(firms: DataFrame, labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Naive Bayes on scope characters for the targets: (company_id, code, score)."""
    # Indexing, training and scoring each read the texts, so they are put together once.
    text = materialize(_char_text(firms).join(labelled, "company_id", "left"), "industry-texts")
    train = text.filter(F.col("label_code").isNotNull())
    text = text.drop("label_code")
    indexer = StringIndexer(inputCol="label_code", outputCol="label",
                            stringOrderType="frequencyDesc").fit(train)
    model = Pipeline(stages=[
        HashingTF(inputCol="chars", outputCol="features", numFeatures=FALLBACK_FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ]).fit(indexer.transform(train))
    scored = model.transform(
        text.join(targets, "company_id", "right")
        .withColumn("chars", F.coalesce("chars", F.array().cast("array<string>"))))
    labels = F.array(*[F.lit(code) for code in indexer.labelsArray[0]])
    return scored.select(
        "company_id",
        F.get(labels, F.col("prediction").cast("int")).alias("code"),
        F.array_max(vector_to_array("probability")).cast("double").alias("score"))


def predict_industry(firms: DataFrame, classified: DataFrame, codes: DataFrame) -> DataFrame:
    """(company_id, code, score) for firms that declare no code and for held-out ids."""
    # The labels and candidate rows feed several passes (prior, training iterations, scoring),
    # so they are written once into the session's shared checkpoint folder.
    declared = _declared(firms, codes)
    labelled = materialize(declared.filter(~_is_held_out()), "industry-labels")
    prior = code_prior(labelled)
    candidates = materialize(candidate_rows(classified, codes, prior), "industry-candidates")

    train = (candidates.join(labelled, "company_id")
             .withColumn("label", (F.col("code") == F.col("label_code")).cast("double")))
    assembler = VectorAssembler(inputCols=CANDIDATE_FEATURES, outputCol="features")
    ranker = LogisticRegression(maxIter=100, regParam=0.001).fit(assembler.transform(train))

    targets = _targets(firms)
    scored = ranker.transform(assembler.transform(candidates.join(targets, "company_id")))
    best = (scored.select("company_id", "code",
                          F.get(vector_to_array("probability"), 1).alias("p"))
            .groupBy("company_id")
            .agg(F.max_by(F.struct("code", "p"), F.struct("p", "code")).alias("best"))
            .select("company_id", F.col("best.code").alias("code"),
                    F.col("best.p").cast("double").alias("score")))

    rest = targets.join(best.select("company_id"), "company_id", "left_anti")
    fallback = _fallback_predictions(firms, labelled, rest)
    return best.unionByName(fallback)


def held_out_accuracy(predictions: DataFrame, firms: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of held-out ids whose predicted code equals the declared one."""
    truth = _declared(firms, codes).filter(_is_held_out())
    joined = predictions.join(truth, "company_id")
    return joined.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("code") == F.col("label_code")).cast("double")).alias("accuracy"))
