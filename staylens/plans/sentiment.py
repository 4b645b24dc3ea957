"""Naive Bayes review sentiment: corpus, features, training and scoring.

Two interchangeable forms of one multinomial naive Bayes model:

* **Relational**: every step is a DataFrame aggregation or join keyed by term,
  so vocabulary, weights and scores never pass through the driver and the
  weights can be reported per term. Scoring joins each text's tokens to the
  per-term weights (broadcast after a size check, so the tokens are never
  shuffled by term) and sums per text; a text with no known term gets the
  class priors.
* **Pipeline**: ``RegexTokenizer`` -> ``CountVectorizer`` -> ``StringIndexer``
  -> ``NaiveBayes`` from ``pyspark.ml``, saved and loaded as one
  ``PipelineModel``. The vocabulary (at most ``vocab_size`` terms) and the
  K x V weight matrix are the only things collected, both bounded.

Both use smoothing 1 by default: ``log_prior = ln((n_c + 1) / (N + K))`` and
``log_likelihood = ln((tf_cw + 1) / (tf_c + V))``.

Sampling and the train/test split hash ``(seed, line_no)``, so they repeat
exactly for a seed whatever the partitioning, and the two use different seeds
so the split is independent of the sample.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer, CountVectorizerModel, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import col_
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

TOKEN_PATTERN = r"\W+"
VOCAB_SIZE = 262144
MIN_DF = 2
SAMPLE_SEED = 0
SPLIT_SEED = 2023
# Characters deleted from free text before scoring: , ; . : ( ) [ ] ! ?
PUNCTUATION = r"[,;.:()\[\]!?]"
# What a text gets from a model that has learned from no labelled row.
NO_SENTIMENT = ["cast(null as string) sentiment", "cast(null as double) p_positive", "cast(null as double) p_negative"]


# ---------------------------------------------------------------- corpus

def build_sentiment_corpus(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Up to two labelled rows per review from one scan: ('Negative', negative
    text) unless it contains 'No Negative', ('Positive', positive text) unless
    it contains 'No Positive' (exact case). Empty text and repeats stay."""
    keep = keep or []
    neg = F.coalesce(F.col("negative_review"), F.lit(""))
    pos = F.coalesce(F.col("positive_review"), F.lit(""))
    both = F.array(
        F.struct(F.lit("Negative").alias("label_string"), neg.alias("text"),
                 (~neg.contains("No Negative")).alias("_keep")),
        F.struct(F.lit("Positive").alias("label_string"), pos.alias("text"),
                 (~pos.contains("No Positive")).alias("_keep")))
    return (reviews.select(*keep, F.inline(both)).where("_keep")
            .select(*keep, "label_string", "text"))


def _uniform(seed: int, key: str | Column) -> Column:
    """A pseudo-random number in [0, 1) per row, fixed by seed and key."""
    h = F.xxhash64(F.lit(f"staylens:{seed}"), col_(key))
    return (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def sample_corpus(corpus: DataFrame, n: int | None = 100000, seed: int = SAMPLE_SEED,
                  key: str = "line_no") -> DataFrame:
    """Uniform sample without replacement of ``min(n, N)`` rows.

    Every row gets a hash-derived uniform number and the ``n`` smallest win. A
    cheap pre-filter at a little above ``n / N`` keeps the final bounded
    top-n to about ``n`` rows instead of the whole corpus; if it ever keeps too
    few, the top-n runs over all rows, so the result is the same either way.
    """
    if n is None:
        return corpus
    total = corpus.count()
    if n >= total:
        return corpus
    u = _uniform(seed, key)
    frac = min(1.0, n / total + 6.0 * math.sqrt(n) / total + 1e-6)
    ranked = corpus.withColumn("_u", u)
    candidates = ranked.where(F.col("_u") < F.lit(frac))
    source = candidates if candidates.count() >= n else ranked
    return source.orderBy("_u", key).limit(int(n)).drop("_u")


def split_train_test(corpus: DataFrame, train: float = 0.7, seed: int = SPLIT_SEED,
                     key: str = "line_no") -> DataFrame:
    """Add ``split`` = 'train' or 'test', pseudo-random per row."""
    return corpus.withColumn(
        "split", F.when(_uniform(seed, key) < F.lit(train), F.lit("train")).otherwise(F.lit("test")))


def strip_punctuation(c: str | Column, replacement: str = "") -> Column:
    """Delete , ; . : ( ) [ ] ! ? or put ``replacement`` in place of each; null stays null."""
    return F.regexp_replace(col_(c), PUNCTUATION, replacement)


def tokens(c: str | Column) -> Column:
    """Lower-case word tokens split at runs of characters other than ASCII
    letters, digits and underscore; empty pieces dropped. The same split as
    ``RegexTokenizer(pattern=r"\\W+")``."""
    # Separators only leave empty pieces at the ends, so trimming them first
    # gives the non-empty tokens without a per-element lambda.
    body = F.regexp_replace(F.lower(F.coalesce(col_(c), F.lit(""))), r"^\W+|\W+$", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, TOKEN_PATTERN, -1))


def tokenize_corpus(corpus: DataFrame) -> DataFrame:
    """One row per token: ``line_no, position, token``."""
    return corpus.select("line_no", F.posexplode(tokens("text")).alias("position", "token"))


# ---------------------------------------------------------------- features

def document_terms(corpus: DataFrame, key: str = "line_no") -> DataFrame:
    """``key, term, count``: occurrences of each term in each document."""
    return (corpus.select(key, F.explode(tokens("text")).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def corpus_vocabulary(corpus: DataFrame, min_df: int = MIN_DF, vocab_size: int = VOCAB_SIZE,
                      key: str = "line_no") -> DataFrame:
    """Terms in at least ``min_df`` documents, with document and term
    frequencies; at most ``vocab_size`` of them, the most frequent kept."""
    vocab = (document_terms(corpus, key).groupBy("term")
             .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("term_freq"))
             .where(F.col("doc_freq") >= F.lit(min_df)))
    # The cap is the vocabulary size bound itself; the top-n keeps only that many rows.
    return vocab.orderBy(F.desc("term_freq"), "term").limit(vocab_size)


def term_count_vectors(corpus: DataFrame, vocabulary: DataFrame, key: str = "line_no") -> DataFrame:
    """Sparse raw term counts per document over the vocabulary: ``key, term, count``.
    The vocabulary is broadcast when measured small, so tokens are filtered
    before the per-document aggregation instead of shuffled by term."""
    vocab = broadcast_if_small(materialize(vocabulary.select("term")))
    return (corpus.select(key, F.explode(tokens("text")).alias("term"))
            .join(vocab, "term", "left_semi")
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def label_index(corpus: DataFrame) -> DataFrame:
    """``label_string, n_rows, label``: labels numbered 0, 1, ... by falling
    frequency, ties by name. The window sees one row per distinct label."""
    counts = corpus.groupBy("label_string").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.desc("n_rows"), "label_string")
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


# ---------------------------------------------------------------- relational model

def label_terms(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``label_string, term, tf``: occurrences of each vocabulary term in the
    documents of each label (terms absent from a label have no row)."""
    return (corpus.select("label_string", F.explode(tokens("text")).alias("term"))
            .join(broadcast_if_small(vocabulary.select("term")), "term", "left_semi")
            .groupBy("label_string", "term").agg(F.count(F.lit(1)).alias("tf")))


def term_weights(corpus: DataFrame, vocabulary: DataFrame, smoothing: float = 1.0,
                 labels: DataFrame | None = None) -> DataFrame:
    """Naive Bayes weights per (label, vocabulary term), unseen terms included:
    ``label_string, term, log_likelihood, log_prior``.

    The vocabulary (at most ``VOCAB_SIZE`` rows) and the label counts are
    materialised once, since the weights use each of them several times; a
    caller that already has the corpus's ``label_index`` can pass it.
    """
    vocabulary = materialize(vocabulary.select("term"))
    labels = materialize(label_index(corpus)) if labels is None else labels
    everything = Window.partitionBy()  # over the few label rows only
    priors = labels.select(
        "label_string",
        F.log((F.col("n_rows") + F.lit(smoothing))
              / (F.sum("n_rows").over(everything) + F.count(F.lit(1)).over(everything) * F.lit(smoothing))
              ).alias("log_prior"))
    # The label names are at most a handful of values; each vocabulary row is
    # paired with every one of them by exploding a literal array.
    names = [r["label_string"] for r in labels.select("label_string").collect()]
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("label_string"))
    full = (grid.join(label_terms(corpus, vocabulary), ["label_string", "term"], "left")
            .select("label_string", "term", F.coalesce("tf", F.lit(0)).alias("tf")))
    totals = full.groupBy("label_string").agg(F.sum("tf").alias("tf_c"))
    v = vocabulary.agg(F.count(F.lit(1))).scalar()
    return (full.join(totals, "label_string").join(priors, "label_string")
            .select("label_string", "term",
                    F.log((F.col("tf") + F.lit(smoothing)) / (F.col("tf_c") + v * F.lit(smoothing)))
                    .alias("log_likelihood"),
                    "log_prior"))


def score_texts(texts: DataFrame, weights: DataFrame, label_order: DataFrame,
                key: str, text_col: str = "text", replacement: str = "") -> DataFrame:
    """Score texts with relational weights: ``key, sentiment, p_positive,
    p_negative``. Punctuation is deleted first, or replaced by ``replacement``.

    Tokens of each text are joined to the per-term weights (one row per term,
    one column per label) and summed per text; ``explode_outer`` keeps texts
    without tokens, which then get the priors. Ties go to the label with the
    lower number in ``label_order``. Without any label there is no sentiment: all
    three are null.
    """
    order = [(r["label_string"], r["label"]) for r in
             label_order.select("label_string", "label").collect()]
    names = [n for n, _ in sorted(order, key=lambda x: x[1])]
    if not names:
        return texts.selectExpr(f"`{key}`", *NO_SENTIMENT)
    priors = {r["label_string"]: r["log_prior"] for r in
              weights.select("label_string", "log_prior").distinct().collect()}
    # One row per vocabulary term: broadcast when measured small, so the
    # tokens of every text are scored where they are, without a shuffle by term.
    wide = broadcast_if_small(materialize(weights.groupBy("term").pivot("label_string", names)
                                          .agg(F.first("log_likelihood"))))
    toks = texts.select(key, F.explode_outer(tokens(strip_punctuation(text_col, replacement))).alias("term"))
    sums = (toks.join(wide, "term", "left").groupBy(key)
            .agg(*[F.sum(F.coalesce(F.col(f"`{n}`"), F.lit(0.0))).alias(f"_s{i}")
                   for i, n in enumerate(names)]))
    scores = [F.lit(priors.get(n, float("-inf"))) + F.col(f"_s{i}") for i, n in enumerate(names)]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    exps = [F.exp(s - top) for s in scores]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    probs = {n: e / total for n, e in zip(names, exps)}
    choice = None
    for i, n in enumerate(names):  # the first label reaching the top score wins ties
        choice = (F.when(scores[i] == top, F.lit(n)) if choice is None
                  else choice.when(scores[i] == top, F.lit(n)))
    return sums.select(key, choice.alias("sentiment"),
                       probs.get("Positive", F.lit(0.0)).alias("p_positive"),
                       probs.get("Negative", F.lit(0.0)).alias("p_negative"))


def classify_counts(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """``line_no, label, prediction, probability`` for lines with feature ``indices`` and
    ``values``, by weights per label and ``feature_index``. Ties go to the lower label.

    Every task gets the weights as one value, whose size is labels times features, so
    each line is scored within its row.
    """
    per_label = weights.groupBy("label").agg(
        F.first("log_prior").alias("log_prior"),
        F.sort_array(F.collect_list(F.struct("feature_index", "log_likelihood"))).getField("log_likelihood").alias("terms"))
    model = materialize(per_label.agg(F.collect_list(F.struct("label", "log_prior", "terms")).alias("model"))).scalar()

    def score(label: Column) -> Column:
        parts = F.zip_with("indices", "values", lambda i, value: value * F.get(label["terms"], i))
        total = label["log_prior"] + F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
        return F.struct(total.alias("score"), (-label["label"]).alias("order"))

    scored = (lines.select("line_no", "label", "indices", "values", model.alias("model"))
              .select("line_no", "label", F.transform("model", score).alias("scores"))
              .withColumn("best", F.array_max("scores")))
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    return scored.select("line_no", "label", (-F.col("best.order")).alias("prediction"), (1 / total).alias("probability"))


def evaluate_sentiment(corpus: DataFrame, smoothing: float = 1.0, train: float = 0.7,
                       seed: int = SPLIT_SEED, vocabulary_from: str = "all",
                       key: str = "line_no") -> DataFrame:
    """Held-out accuracy: ``n_test, n_correct, accuracy``. The vocabulary is
    fitted on all rows (default) or, with ``vocabulary_from="train"``, on the
    training rows only. Without test rows the accuracy is null."""
    split = split_train_test(corpus, train, seed, key)
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    vocab = corpus_vocabulary(corpus if vocabulary_from == "all" else train_rows, key=key)
    model = fit_classifier(train_rows, vocab, label_index(corpus), smoothing)
    judged = score_rows(model, test_rows.select("label_string", "text"))
    return judged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("sentiment") == F.col("label_string")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_test")))


def cross_validate_smoothing(corpus: DataFrame, grid: tuple[float, ...], folds: int = 3,
                             seed: int = SPLIT_SEED, key: str = "line_no") -> DataFrame:
    """Mean held-out accuracy over ``folds`` folds for each smoothing value:
    ``smoothing, mean_accuracy``.

    Naive Bayes counts add up, so one pass counts terms per (fold, label,
    term); the training counts with fold f held out are the totals minus fold
    f's. One join of each document's term counts with the per-(fold, term)
    weights of every smoothing value then scores all held-out documents for
    the whole grid at once. The vocabulary is fitted on all rows, as a
    pipeline fitted before cross-validation would. Ties go to the lower label
    number. Without any row the accuracies are null.
    """
    c = corpus.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), F.col(key)), F.lit(folds)).cast("int"))
    vocab = materialize(corpus_vocabulary(corpus, key=key).select("term"))
    v = vocab.count()
    # Document counts per (fold, label): folds x labels numbers. The label
    # numbering (falling frequency, ties by name) follows from their totals.
    n_fold = {(r["fold"], r["label_string"]): r["n"] for r in
              c.groupBy("fold", "label_string").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals: dict[str, int] = {}
    for (_, name), n in n_fold.items():
        totals[name] = totals.get(name, 0) + n
    names = sorted(totals, key=lambda name: (-totals[name], name))
    k = len(names)
    if not k:
        return corpus.sparkSession.createDataFrame([(float(a), None) for a in grid], "smoothing double, mean_accuracy double")
    dt = materialize(c.select(key, "fold", "label_string", F.explode(tokens("text")).alias("term"))
                     .join(broadcast_if_small(vocab), "term", "left_semi")
                     .groupBy(key, "fold", "label_string", "term").agg(F.count(F.lit(1)).alias("cnt")))
    tf = dt.groupBy("fold", "label_string", "term").agg(F.sum("cnt").alias("tf"))
    total = tf.groupBy("label_string", "term").agg(F.sum("tf").alias("tf_all"))
    cells = (vocab.select("term", F.explode(F.array(*[F.lit(n) for n in names])).alias("label_string"))
             .select("term", "label_string", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("held_out")))
    train = (cells.join(total, ["label_string", "term"], "left")
             .join(tf.withColumnRenamed("fold", "held_out"), ["held_out", "label_string", "term"], "left")
             .select("held_out", "label_string", "term",
                     (F.coalesce("tf_all", F.lit(0)) - F.coalesce("tf", F.lit(0))).alias("tf_train")))
    by_label = Window.partitionBy("held_out", "label_string")
    weights = train.select(
        "held_out", "term", "label_string",
        *[F.log((F.col("tf_train") + F.lit(a)) / (F.sum("tf_train").over(by_label) + F.lit(v * a)))
          .alias(f"ll{i}") for i, a in enumerate(grid)])
    wide = broadcast_if_small(materialize(
        weights.groupBy("held_out", "term").pivot("label_string", names)
        .agg(*[F.first(f"ll{i}").alias(f"ll{i}") for i in range(len(grid))])))
    cols = {(i, j): f"`{n}_ll{i}`" for i in range(len(grid)) for j, n in enumerate(names)}
    sums = (dt.join(wide.withColumnRenamed("held_out", "fold"), ["fold", "term"])
            .groupBy(key).agg(*[F.sum(F.col("cnt") * F.col(cols[ij])).alias(f"_s{ij[0]}_{ij[1]}")
                                for ij in cols]))
    docs = c.select(key, "fold", "label_string").join(sums, key, "left")
    n_label = totals
    rows = []
    accuracy_cols = []
    for i, a in enumerate(grid):
        scores = []
        for j, n in enumerate(names):
            prior = None
            for f in range(folds):
                n_c = n_label[n] - n_fold.get((f, n), 0)
                n_all = sum(n_label[m] - n_fold.get((f, m), 0) for m in names)
                value = math.log((n_c + a) / (n_all + k * a))
                prior = (F.when(F.col("fold") == f, F.lit(value)) if prior is None
                         else prior.when(F.col("fold") == f, F.lit(value)))
            scores.append(prior + F.coalesce(F.col(f"_s{i}_{j}"), F.lit(0.0)))
        top = F.greatest(*scores) if k > 1 else scores[0]
        choice = None
        for j, n in enumerate(names):
            choice = (F.when(scores[j] == top, F.lit(n)) if choice is None
                      else choice.when(scores[j] == top, F.lit(n)))
        accuracy_cols.append(F.avg((choice == F.col("label_string")).cast("double")).alias(f"acc{i}"))
    per_fold = docs.groupBy("fold").agg(*accuracy_cols)
    means = per_fold.agg(*[F.avg(f"acc{i}").alias(f"acc{i}") for i in range(len(grid))]).collect()[0]
    for i, a in enumerate(grid):
        rows.append((float(a), float(means[f"acc{i}"])))
    return corpus.sparkSession.createDataFrame(rows, "smoothing double, mean_accuracy double")


# ---------------------------------------------------------------- pipeline model

def feature_pipeline(min_df: int = MIN_DF, vocab_size: int = 2**31 - 1) -> Pipeline:
    """Tokenizer -> term counts -> label numbers by falling frequency. Every term found
    in at least ``min_df`` rows is kept unless ``vocab_size`` says otherwise."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN,
                       toLowercase=True, minTokenLength=1),
        CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df),
                        vocabSize=vocab_size),
        StringIndexer(inputCol="label_string", outputCol="label",
                      stringOrderType="frequencyDesc"),
    ])


def train_pipeline(sample: DataFrame, smoothing: float = 1.0, train: float = 0.7,
                   seed: int = SPLIT_SEED, key: str = "line_no", vocabulary_from: str = "all"):
    """Fit features on the sample, naive Bayes on its train split.

    By default the vocabulary and label numbers are fitted on the whole
    sample, before the split, as the model has always been built; with
    ``vocabulary_from="train"`` they are fitted on the training rows only, so
    the held-out rows are unseen text. A sample without labelled rows is refused.

    Returns ``(model, featured, report)``: the ``PipelineModel`` (features,
    classifier, label names), the featured sample with its split, and one row
    ``n_train, n_test, n_correct, accuracy`` over the test split.
    """
    if sample.isEmpty():
        raise ValueError("there are no labelled rows to train on")
    sample = split_train_test(sample.withColumn("text", F.coalesce("text", F.lit(""))), train, seed, key)
    fit_rows = sample if vocabulary_from == "all" else sample.where(F.col("split") == "train")
    features = feature_pipeline().fit(fit_rows)
    featured = features.transform(sample).persist()
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial",
                    featuresCol="features", labelCol="label").fit(featured.where("split = 'train'"))
    indexer = features.stages[-1]
    model = PipelineModel(stages=[*features.stages, nb,
                                  IndexToString(inputCol="prediction", outputCol="sentiment",
                                                labels=indexer.labels)])
    tested = nb.transform(featured.where("split = 'test'"))
    n_train = featured.agg(F.count_if(F.col("split") == "train")).scalar()
    report = (tested.agg(F.count(F.lit(1)).alias("n_test"),
                         F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
              .select(n_train.alias("n_train"), "n_test", "n_correct",
                      F.try_divide(F.col("n_correct"), F.col("n_test")).alias("accuracy")))
    return model, featured, report


def fit_classifier(corpus: DataFrame, vocabulary: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> PipelineModel | None:
    """The model of :func:`term_weights` as a pipeline, which scores each text within
    its own row. The terms (at most ``VOCAB_SIZE``) and the ``label_index`` rows are
    collected, since every task needs them. Without any row to learn from there is no model."""
    if corpus.isEmpty():
        return None
    terms = [r["term"] for r in vocabulary.select("term").collect()]
    names = [r["label_string"] for r in labels.orderBy("label").collect()]
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True, minTokenLength=1)
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    indexer = StringIndexerModel.from_labels(names, inputCol="label_string", outputCol="label")
    rows = corpus.select("label_string", F.coalesce("text", F.lit("")).alias("text"))
    featured = PipelineModel(stages=[tokenizer, counter, indexer]).transform(rows)
    bayes = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label").fit(featured)
    return PipelineModel(stages=[tokenizer, counter, bayes, IndexToString(inputCol="prediction", outputCol="sentiment", labels=names)])


def score_rows(model: PipelineModel | None, texts: DataFrame, replacement: str | None = None) -> DataFrame:
    """``texts`` with ``sentiment, p_positive, p_negative`` of their ``text``. With a
    ``replacement``, which may be empty, each punctuation mark is replaced by it first.
    Without a model all three are null."""
    if model is None:
        return texts.selectExpr("*", *NO_SENTIMENT)
    text = F.coalesce("text", F.lit(""))
    scored = model.transform(texts.select(F.struct("*").alias("_row"), (text if replacement is None else strip_punctuation(text, replacement)).alias("text")))
    names, probability = model.stages[-1].getLabels(), vector_to_array("probability")
    return scored.select("_row.*", "sentiment", *[
        (probability[names.index(name)] if name in names else F.lit(0.0)).alias(f"p_{name.lower()}") for name in ("Positive", "Negative")])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classify_texts(model: PipelineModel, texts: DataFrame, key: str = "text_id") -> DataFrame:
    """``key, sentiment, p_positive, p_negative`` for texts with non-null text,
    punctuation deleted first. Unknown words are ignored; a text with none
    gets the class priors."""
    prepared = texts.where(F.col("text").isNotNull()).select(key, "text")
    return score_rows(model, prepared, "").drop("text")
