"""Sentiment jobs over the stored tables.

The corpus is ``labelled_texts`` (raw ``label , text`` lines); free texts to
score are ``guest_texts``; review texts come from ``hotel_reviews``. Models
and side outputs go to the caller's folders, or to a fresh folder under the
session's checkpoint directory (shared storage on a cluster) when none is
given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans import sentiment as nb
from staylens.plans.tables import finish, reviews, table
from staylens.operators.joins import broadcast_if_small
from staylens.session import checkpoint_dir, materialize
from staylens.sources import corpus as corpus_src
from staylens.sources import libsvm as libsvm_src
from staylens.sources.reviews import PARSE_REVIEWS_SQL


def _work_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "staylens", f"{name}-{uuid.uuid4().hex}")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_src.read_labelled_corpus(table(spark, tables_dir, "labelled_texts"))


def read_labelled_corpus(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Good corpus rows; lines without a valid label go to ``quarantine``."""
    lines = table(spark, tables_dir, "labelled_texts")
    if quarantine is not None:
        corpus_src.quarantined_corpus_lines(lines).write.mode("errorifexists").parquet(quarantine)
    return finish(corpus_src.read_labelled_corpus(lines), out)


def build_sentiment_corpus(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Labelled corpus from review texts; ``out`` receives ``label , text`` lines."""
    df = nb.build_sentiment_corpus(reviews(spark, tables_dir))
    if out is not None:
        corpus_src.write_corpus_lines(df, out)
    return df


def sample_corpus(spark: SparkSession, tables_dir: str, n: int | None = 100000,
                  seed: int = nb.SAMPLE_SEED, out: str | None = None) -> DataFrame:
    return finish(nb.sample_corpus(_corpus(spark, tables_dir), n, seed), out)


def tokenize_corpus(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(nb.tokenize_corpus(_corpus(spark, tables_dir)), out)


def corpus_vocabulary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(nb.corpus_vocabulary(_corpus(spark, tables_dir)), out)


def term_count_vectors(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    c = _corpus(spark, tables_dir)
    return finish(nb.term_count_vectors(c, nb.corpus_vocabulary(c)), out)


def label_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(nb.label_index(_corpus(spark, tables_dir)), out)


def split_train_test(spark: SparkSession, tables_dir: str, train: float = 0.7,
                     seed: int = nb.SPLIT_SEED, out: str | None = None) -> DataFrame:
    return finish(nb.split_train_test(_corpus(spark, tables_dir), train, seed)
                  .select("line_no", "split"), out)


def sentiment_term_weights(spark: SparkSession, tables_dir: str, smoothing: float = 1.0,
                           out: str | None = None) -> DataFrame:
    """Naive Bayes weights fitted on the whole corpus, per label and term."""
    c = _corpus(spark, tables_dir)
    return finish(nb.term_weights(c, nb.corpus_vocabulary(c), smoothing), out)


def evaluate_sentiment(spark: SparkSession, tables_dir: str, smoothing: float = 1.0,
                       vocabulary_from: str = "all", out: str | None = None) -> DataFrame:
    return finish(nb.evaluate_sentiment(_corpus(spark, tables_dir), smoothing,
                                        vocabulary_from=vocabulary_from), out)


def strip_punctuation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    texts = table(spark, tables_dir, "guest_texts")
    return finish(texts.select("text_id", nb.strip_punctuation("text").alias("text")), out)


def _whole_corpus_model(spark: SparkSession, tables_dir: str):
    """Relational weights fitted on the whole corpus (at most labels x
    vocabulary rows), materialised once because scoring reads them twice."""
    c = _corpus(spark, tables_dir)
    labels = materialize(nb.label_index(c))
    weights = materialize(nb.term_weights(c, nb.corpus_vocabulary(c), labels=labels))
    return weights, labels


def predict_sentiment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score guest texts with the model fitted on the whole corpus."""
    weights, labels = _whole_corpus_model(spark, tables_dir)
    texts = table(spark, tables_dir, "guest_texts").where(F.col("text").isNotNull())
    return finish(nb.score_texts(texts, weights, labels, "text_id"), out)


def compare_punctuation_handling(spark: SparkSession, tables_dir: str, replacement: str = " ",
                                 out: str | None = None) -> DataFrame:
    """How guest texts score with punctuation deleted, as :func:`predict_sentiment` does,
    and with each mark replaced: 'good,clean' is one unknown word or two known ones."""
    model = _whole_corpus_pipeline(spark, tables_dir)
    texts = table(spark, tables_dir, "guest_texts").where(F.col("text").isNotNull()).select("text_id", "text")
    deleted = nb.score_rows(model, texts, "").select(
        "text_id", "text", F.col("p_positive").alias("p_positive_deleted"), F.col("sentiment").alias("_deleted"))
    return finish(nb.score_rows(model, deleted, replacement).select(
        "text_id", "p_positive_deleted", F.col("p_positive").alias("p_positive_replaced"),
        (F.col("sentiment") != F.col("_deleted")).alias("changed")), out)


def _whole_corpus_pipeline(spark: SparkSession, tables_dir: str):
    c = _corpus(spark, tables_dir)
    return nb.fit_classifier(c, nb.corpus_vocabulary(c), nb.label_index(c))


def _scored_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts scored by the whole-corpus model in one scan of the reviews."""
    model = _whole_corpus_pipeline(spark, tables_dir)
    return nb.score_rows(model, nb.build_sentiment_corpus(reviews(spark, tables_dir), keep=["hotel_name"]), "")


def sentiment_by_hotel(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per hotel: review texts, how many the model reads as positive, how many
    were written as positive, and the predicted positive share. What the model reads
    is null if there were no labelled rows to learn from."""
    s = _scored_review_texts(spark, tables_dir)
    return finish(s.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.when(F.count("sentiment") > 0, F.count_if(F.col("sentiment") == "Positive")).alias("n_pred_positive"),
        F.count_if(F.col("label_string") == "Positive").alias("n_labelled_positive"),
    ).withColumn("share_pred_positive", F.col("n_pred_positive") / F.col("n_texts")), out)


def misclassified_reviews(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Review texts whose predicted sentiment differs from the field they were written in."""
    s = _scored_review_texts(spark, tables_dir)
    return finish(s.where(F.col("sentiment") != F.col("label_string")).select(
        "hotel_name", "label_string", F.col("sentiment").alias("predicted"), "text", "p_positive"), out)


def train_sentiment_model(spark: SparkSession, tables_dir: str, n: int | None = 100000,
                          smoothing: float = 1.0, model_dir: str | None = None,
                          libsvm_dir: str | None = None) -> DataFrame:
    """Sample the corpus, fit the feature pipeline and naive Bayes, save the
    model and the sampled features (LIBSVM), and report held-out accuracy."""
    sample = nb.sample_corpus(_corpus(spark, tables_dir), n)
    model, featured, report = nb.train_pipeline(sample, smoothing)
    model_dir = model_dir or _work_dir(spark, "sentiment-model")
    libsvm_dir = libsvm_dir or _work_dir(spark, "sentiment-features")
    nb.save_model(model, model_dir)
    libsvm_src.write_libsvm(featured, libsvm_dir)
    result = report.collect()
    featured.unpersist()
    return spark.createDataFrame(result, report.schema)


def classify_texts(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Classify guest texts with a saved model; without ``model_dir`` a model
    is first trained and saved as :func:`train_sentiment_model` does."""
    if model_dir is None:
        model_dir = _work_dir(spark, "sentiment-model")
        train_sentiment_model(spark, tables_dir, model_dir=model_dir)
    model = nb.load_model(model_dir)
    return finish(nb.classify_texts(model, table(spark, tables_dir, "guest_texts")), out)


def read_libsvm_features(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                         out: str | None = None) -> DataFrame:
    lines = table(spark, tables_dir, "libsvm_lines")
    if quarantine is not None:
        libsvm_src.quarantined_libsvm_lines(lines).write.mode("errorifexists").parquet(quarantine)
    return finish(libsvm_src.read_libsvm_features(lines), out)


def train_from_libsvm(spark: SparkSession, tables_dir: str, smoothing: float = 1.0,
                      num_features: int = libsvm_src.NUM_FEATURES,
                      model_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on the valid LIBSVM lines, weights per label
    and feature index (all ``num_features`` of them). The weights table is the
    saved model."""
    lines = libsvm_src.parse_libsvm_lines(table(spark, tables_dir, "libsvm_lines"), num_features)
    valid = lines.where(F.col("reason").isNull())
    everything = Window.partitionBy()  # over the few label rows only
    per_label = valid.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    priors = per_label.select(
        "label", F.log((F.col("n_c") + F.lit(smoothing))
                       / (F.sum("n_c").over(everything)
                          + F.count(F.lit(1)).over(everything) * F.lit(smoothing))).alias("log_prior"))
    sums = (valid.select("label", F.inline(F.arrays_zip(F.col("indices").alias("feature_index"),
                                                        F.col("values").alias("value"))))
            .groupBy("label", "feature_index").agg(F.sum("value").alias("tf")))
    names = [r["label"] for r in per_label.select("label").collect()]
    grid = spark.range(num_features).select(
        F.col("id").cast("int").alias("feature_index"),
        F.explode(F.array(*[F.lit(x) for x in names]).cast("array<double>")).alias("label"))
    full = (grid.join(sums, ["label", "feature_index"], "left")
            .select("label", "feature_index", F.coalesce("tf", F.lit(0.0)).alias("tf")))
    totals = full.groupBy("label").agg(F.sum("tf").alias("tf_c"))
    weights = (full.join(totals, "label").join(priors, "label")
               .select("label", "feature_index",
                       F.log((F.col("tf") + F.lit(smoothing))
                             / (F.col("tf_c") + F.lit(num_features * smoothing))).alias("log_likelihood"),
                       "log_prior"))
    model_dir = model_dir or _work_dir(spark, "libsvm-model")
    weights.write.mode("errorifexists").parquet(model_dir)
    return spark.read.parquet(model_dir)


def classify_libsvm_lines(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Predicted label of every valid LIBSVM line by a model that :func:`train_from_libsvm`
    saved, and its probability. Without ``model_dir`` a model is trained and saved first."""
    if model_dir is None:
        model_dir = _work_dir(spark, "libsvm-model")
        train_from_libsvm(spark, tables_dir, model_dir=model_dir)
    weights = spark.read.parquet(model_dir)
    # A model that has learned from no line has no weights, and nothing is classified.
    last = weights.agg(F.max("feature_index")).first()[0]
    lines = libsvm_src.parse_libsvm_lines(table(spark, tables_dir, "libsvm_lines"), 0 if last is None else last + 1)
    return finish(nb.classify_counts(lines.where(F.col("reason").isNull()), weights), out)


def export_libsvm_features(spark: SparkSession, tables_dir: str, out: str | None = None,
                           index_map: str | None = None) -> DataFrame:
    """Corpus term counts as LIBSVM lines with 1-based indices, ascending. The lines go
    to ``out`` and the term of each index to ``index_map``, by default ``out`` with
    ``-terms`` added, since the lines cannot be read without it.

    Terms are numbered by a window over the vocabulary, which holds at most
    the vocabulary size in rows; each document's pairs are gathered with
    ``collect_list`` per document, bounded by that document's length.
    """
    c = _corpus(spark, tables_dir)
    vocab = materialize(nb.corpus_vocabulary(c))
    index = vocab.select("term", F.row_number().over(
        Window.orderBy(F.desc("term_freq"), "term")).cast("int").alias("index"))
    labels = broadcast_if_small(materialize(nb.label_index(c).select("label_string", "label")))
    index = broadcast_if_small(materialize(index))
    pairs = (nb.term_count_vectors(c, vocab).join(index, "term")
             .groupBy("line_no")
             .agg(F.array_sort(F.collect_list(F.struct("index", "count"))).alias("_p")))
    body = F.transform("_p", lambda p: F.concat(p["index"].cast("string"), F.lit(":"),
                                                p["count"].cast("double").cast("string")))
    lines = (c.select("line_no", "label_string").join(labels, "label_string")
             .join(pairs, "line_no", "left")
             .select("line_no", F.concat_ws(" ", F.format_string("%.1f", "label"),
                                            F.coalesce(F.array_join(body, " "), F.lit(""))).alias("line")))
    lines = lines.select("line_no", F.rtrim("line").alias("line"))
    if out is not None:
        lines.select("line").write.mode("errorifexists").text(out)
        index_map = index_map or out.rstrip("/") + "-terms"
    if index_map is not None:
        index.write.mode("errorifexists").parquet(index_map)
    return lines


def tune_smoothing(spark: SparkSession, tables_dir: str,
                   grid: tuple[float, ...] = (0.1, 0.5, 1.0, 2.0, 5.0), folds: int = 3,
                   seed: int = nb.SPLIT_SEED) -> DataFrame:
    """Cross-validated accuracy of naive Bayes for each smoothing value, and
    which one is chosen (the best mean accuracy; ties to the earlier grid
    value; none without labelled rows). Folds come from a hash of the line number, so they do not depend
    on partitioning; all folds and grid values are scored in one pass."""
    cv = nb.cross_validate_smoothing(_corpus(spark, tables_dir), grid, folds, seed).collect()
    known = [i for i, r in enumerate(cv) if r.mean_accuracy is not None]
    best = max(known, key=lambda i: (cv[i].mean_accuracy, -i), default=None)
    rows = [(r.smoothing, r.mean_accuracy, i == best) for i, r in enumerate(cv)]
    return spark.createDataFrame(rows, "smoothing double, mean_accuracy double, chosen boolean")


def tune_smoothing_with_pipeline(spark: SparkSession, tables_dir: str,
                                 grid: tuple[float, ...] = (0.1, 0.5, 1.0, 2.0, 5.0), folds: int = 3,
                                 seed: int = nb.SPLIT_SEED, parallelism: int = 4) -> DataFrame:
    """The same cross-validation with ``pyspark.ml``'s ``CrossValidator`` over
    the feature pipeline, on the same hashed folds: one classifier fit per
    fold and grid value. Gives the same accuracies as :func:`tune_smoothing`."""
    c = _corpus(spark, tables_dir).withColumn("text", F.coalesce("text", F.lit("")))
    featured = (nb.feature_pipeline().fit(c).transform(c)
                .withColumn("fold", F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), "line_no"),
                                           F.lit(folds)).cast("int"))
                .select("label", "features", "fold").persist())
    estimator = NaiveBayes(modelType="multinomial", featuresCol="features", labelCol="label")
    params = ParamGridBuilder().addGrid(estimator.smoothing, list(grid)).build()
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=params,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
                        foldCol="fold", numFolds=folds, parallelism=parallelism)
    fitted = cv.fit(featured)
    featured.unpersist()
    best = max(range(len(grid)), key=lambda i: (fitted.avgMetrics[i], -i))
    rows = [(float(a), float(m), i == best) for i, (a, m) in enumerate(zip(grid, fitted.avgMetrics))]
    return spark.createDataFrame(rows, "smoothing double, mean_accuracy double, chosen boolean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_C = f"WITH c AS ({corpus_src.READ_LABELLED_CORPUS_SQL})\n"
_TOKS = "list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^a-zA-Z0-9_]+'), lambda x: x <> '')"
_DT = f"""
, t AS (SELECT line_no, label_string, unnest({_TOKS}) AS term FROM c)
, dt AS (SELECT line_no, label_string, term, count(*) AS cnt FROM t GROUP BY ALL)
, vocab AS (SELECT term, count(*) AS doc_freq, sum(cnt) AS term_freq FROM dt GROUP BY term HAVING count(*) >= 2)
"""
_WEIGHTS = _DT + """
, lab AS (SELECT label_string, count(*) AS n_c FROM c GROUP BY 1)
, prior AS (SELECT label_string, ln((n_c + 1) / ((SELECT sum(n_c) FROM lab) + (SELECT count(*) FROM lab))) AS log_prior FROM lab)
, grid AS (SELECT label_string, term FROM lab, vocab)
, tf AS (SELECT g.label_string, g.term, coalesce(sum(dt.cnt), 0) AS tf FROM grid g
         LEFT JOIN dt ON dt.label_string = g.label_string AND dt.term = g.term GROUP BY 1, 2)
, tot AS (SELECT label_string, sum(tf) AS tf_c FROM tf GROUP BY 1)
, w AS (SELECT tf.label_string, term, ln((tf + 1) / (tf_c + (SELECT count(*) FROM vocab))) AS log_likelihood, log_prior
        FROM tf JOIN tot USING (label_string) JOIN prior USING (label_string))
"""

READ_LABELLED_CORPUS_SQL = corpus_src.READ_LABELLED_CORPUS_SQL

BUILD_SENTIMENT_CORPUS_SQL = f"""WITH r AS ({PARSE_REVIEWS_SQL})
SELECT 'Negative' AS label_string, negative_review AS text FROM r WHERE NOT contains(negative_review, 'No Negative')
UNION ALL
SELECT 'Positive' AS label_string, positive_review AS text FROM r WHERE NOT contains(positive_review, 'No Positive')"""

TOKENIZE_CORPUS_SQL = _C + f"""
, t AS (SELECT line_no, {_TOKS} AS toks FROM c)
SELECT line_no, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM (SELECT line_no, toks, unnest(range(1, len(toks) + 1)) AS i FROM t)"""

CORPUS_VOCABULARY_SQL = _C + _DT + "SELECT term, doc_freq, CAST(term_freq AS BIGINT) AS term_freq FROM vocab"

TERM_COUNT_VECTORS_SQL = _C + _DT + "SELECT line_no, term, cnt AS count FROM dt WHERE term IN (SELECT term FROM vocab)"

LABEL_INDEX_SQL = _C + """
SELECT label_string, count(*) AS n_rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, label_string) - 1 AS DOUBLE) AS label
FROM c GROUP BY label_string"""

SENTIMENT_TERM_WEIGHTS_SQL = _C + _WEIGHTS + "SELECT label_string, term, log_likelihood, log_prior FROM w"

STRIP_PUNCTUATION_SQL = "SELECT text_id, regexp_replace(text, '[,;.:()\\[\\]!?]', '', 'g') AS text FROM guest_texts"

PREDICT_SENTIMENT_SQL = _C + _WEIGHTS + f"""
, li AS (SELECT label_string, row_number() OVER (ORDER BY count(*) DESC, label_string) - 1 AS label FROM c GROUP BY 1)
, g AS (SELECT text_id, unnest({_TOKS.replace("text", "regexp_replace(text, '[,;.:()\\[\\]!?]', '', 'g')")}) AS term
        FROM guest_texts WHERE text IS NOT NULL)
, s AS (SELECT x.text_id, p.label_string,
          any_value(p.log_prior) + coalesce(sum(w.log_likelihood), 0) AS score
        FROM (SELECT text_id FROM guest_texts WHERE text IS NOT NULL) x
        CROSS JOIN (SELECT DISTINCT label_string, log_prior FROM w) p
        LEFT JOIN g ON g.text_id = x.text_id
        LEFT JOIN w ON w.term = g.term AND w.label_string = p.label_string
        GROUP BY 1, 2)
, m AS (SELECT text_id, label_string, score, exp(score - max(score) OVER (PARTITION BY text_id)) AS e FROM s)
, pr AS (SELECT text_id, label_string, score, e / sum(e) OVER (PARTITION BY text_id) AS p FROM m)
SELECT text_id,
  arg_min(pr.label_string, (-score, li.label)) AS sentiment,
  coalesce(max(p) FILTER (WHERE pr.label_string = 'Positive'), 0) AS p_positive,
  coalesce(max(p) FILTER (WHERE pr.label_string = 'Negative'), 0) AS p_negative
FROM pr JOIN li USING (label_string) GROUP BY text_id"""

READ_LIBSVM_FEATURES_SQL = libsvm_src.READ_LIBSVM_FEATURES_SQL

TRAIN_FROM_LIBSVM_SQL = rf"""WITH pairs AS ({libsvm_src.READ_LIBSVM_FEATURES_SQL}),
lines AS (SELECT line_no, CAST(tok[1] AS DOUBLE) AS label FROM (
  SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM libsvm_lines
  WHERE length(regexp_replace(line, ' +$', '')) > 0)),
valid AS (
  SELECT line_no, label FROM lines WHERE line_no IN (SELECT line_no FROM pairs)
  UNION ALL
  SELECT line_no, label FROM (SELECT line_no, label, tok FROM (
    SELECT line_no, TRY_CAST(tok[1] AS DOUBLE) AS label, tok FROM (
      SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM libsvm_lines
      WHERE length(regexp_replace(line, ' +$', '')) > 0))
    WHERE len(tok) = 1 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))),
lab AS (SELECT label, count(*) AS n_c FROM valid GROUP BY 1),
grid AS (SELECT label, CAST(i AS INTEGER) AS feature_index FROM lab, range(13384) r(i)),
tf AS (SELECT g.label, g.feature_index, coalesce(sum(p.value), 0) AS tf FROM grid g
       LEFT JOIN pairs p ON p.label = g.label AND p.feature_index = g.feature_index GROUP BY 1, 2),
tot AS (SELECT label, sum(tf) AS tf_c FROM tf GROUP BY 1)
SELECT tf.label, feature_index, ln((tf + 1) / (tf_c + 13384)) AS log_likelihood,
  ln((n_c + 1) / ((SELECT sum(n_c) FROM lab) + (SELECT count(*) FROM lab))) AS log_prior
FROM tf JOIN tot USING (label) JOIN lab USING (label)"""
