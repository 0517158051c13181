"""Keyword-to-mood classification: labels, split, embeddings, models and metrics.

The training set is the hand-labelled keyword table, whose size is bounded by
human labelling, so model parameters (a scaler's medians, a KNN reference
matrix, a random-feature map) are small and shipped to tasks; scoring the open
keyword vocabulary is a distributed ``transform`` or ``mapInPandas`` over it.
Class indices follow alphabetical mood order, as the label encoder defines.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import constants as K
from ..functions.vectors import array_sum_agg
from .ordering import global_positions, positions_within

REQUIRED_LABEL_COLUMNS = ["keyword_id", "keyword_name", "assigned_moods", "assignment_type"]
MODELS = ["knn", "svm", "naive_bayes", "logistic", "mlp", "majority", "prior"]
REAL_MODELS = MODELS[:5]
BASELINES = MODELS[5:]


# --- labels ------------------------------------------------------------------------------


def validate_label_columns(labels: DataFrame) -> DataFrame:
    missing = [c for c in REQUIRED_LABEL_COLUMNS if c not in labels.columns]
    if missing:
        raise ValueError(f"label table lacks required columns: {missing}")
    return labels


def label_queue(keywords: DataFrame, labels: DataFrame, film_keywords: DataFrame, films: DataFrame, n: int = 3) -> DataFrame:
    """Keywords whose name has no label, most used first, each with its ``n`` most popular films' overviews.

    Films with a blank overview count as uses but are no examples. At most ``n`` films of a keyword
    leave a task, and overviews are fetched for those only.
    """
    open_ = keywords.join(labels.select(F.col("keyword_name").alias("name")), "name", "left_anti").select("keyword_id", "name")
    told = F.coalesce(F.col("overview").rlike("[^ \\t\\r\\n]"), F.lit(False))
    uses = film_keywords.join(open_.select("keyword_id"), "keyword_id", "left_semi").join(
        films.select("film_id", "popularity", told.alias("_told")), "film_id")
    counts = uses.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("movie_count"))
    popular = Window.partitionBy("keyword_id").orderBy(F.desc_nulls_last("popularity"), F.asc("film_id"))
    examples = (uses.where("_told").withColumn("_n", F.row_number().over(popular)).where(F.col("_n") <= n)
                .join(films.select("film_id", "overview"), "film_id").groupBy("keyword_id")
                .agg(F.array_sort(F.collect_list(F.struct("_n", "film_id", "overview"))).alias("_e")))
    placed = global_positions(open_.join(counts, "keyword_id"), [F.desc("movie_count"), F.asc("keyword_id")], out="_at")
    return placed.join(examples, "keyword_id", "left").select(
        "keyword_id", "name", "movie_count", (F.col("_at") + 1).cast("long").alias("position"),
        F.coalesce("_e.film_id", F.array().cast("array<bigint>")).alias("film_ids"),
        F.coalesce("_e.overview", F.array().cast("array<string>")).alias("overviews"))


def single_label_keywords(labels: DataFrame) -> DataFrame:
    """Rows of type ``single`` with their mood; any mood outside the seven fails the job."""
    single = validate_label_columns(labels).where(F.col("assignment_type") == "single").select(
        "keyword_id", "keyword_name", F.col("assigned_moods").alias("mood"))
    bad = single.where(F.col("mood").isNull() | ~F.col("mood").isin(K.MOODS)).limit(5).collect()
    if bad:
        raise ValueError(f"unknown mood labels, e.g. {[r['mood'] for r in bad]}")
    return single


def label_distribution(labels: DataFrame) -> DataFrame:
    """Keyword rows per (assignment type, title-cased mood), shares, and the single-label imbalance."""
    parts = F.array_distinct(F.transform(
        F.split(F.col("assigned_moods"), ","),
        lambda p: F.initcap(F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))))
    exploded = labels.select(
        "keyword_id", "assignment_type",
        F.explode(F.when(F.col("assignment_type").isin("single", "multi") & F.col("assigned_moods").isNotNull(),
                         parts).otherwise(F.array(F.lit(None).cast("string")))).alias("mood"))
    counts = exploded.groupBy("assignment_type", "mood").agg(F.countDistinct("keyword_id").alias("rows"))
    per_type = labels.groupBy("assignment_type").agg(F.count(F.lit(1)).alias("_n"))
    single = counts.where(F.col("assignment_type") == "single").agg(
        (F.max("rows") / F.min("rows")).alias("_imb"))
    return (counts.join(per_type, "assignment_type")
            .join(F.broadcast(single.withColumn("assignment_type", F.lit("single"))), "assignment_type", "left")
            .select("assignment_type", "mood", F.col("rows").cast("long"), (F.col("rows") / F.col("_n")).alias("share"),
                    F.col("_imb").cast("double").alias("imbalance")))


def class_names(single: DataFrame) -> list[str]:
    """Present moods in alphabetical (byte) order: index i is class i."""
    return sorted(r["mood"] for r in single.select("mood").distinct().collect())


def mood_label_encoding(single: DataFrame) -> DataFrame:
    names = class_names(single)
    return single.sparkSession.createDataFrame([(m, i) for i, m in enumerate(names)], "mood string, class_index int")


def with_label(df: DataFrame, names: list[str], col: str = "mood") -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)) - 1
    return df.withColumn("label", idx.cast("double"))


def label_name(names: list[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), (idx + 1).cast("int"))


# --- split -------------------------------------------------------------------------------


def largest_remainder(total: int, counts: dict[str, int]) -> dict[str, int]:
    """Share ``total`` among classes in proportion to ``counts`` (ties by class name)."""
    n = sum(counts.values())
    if n == 0 or total == 0:
        return {k: 0 for k in counts}
    exact = {k: total * v / n for k, v in counts.items()}
    quota = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(quota.values())
    for k in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[k] += 1
    return quota


def stratified_split(single: DataFrame, seed: int = 13, test_share: float = 0.1,
                     val_share: float = 0.125) -> DataFrame:
    """Seeded stratified train / validation / test split with exact per-class quotas.

    Test takes ``ceil(0.1 n)`` rows, validation ``ceil(0.125 r)`` of the rest; each is
    shared among moods by largest remainder.  Within a mood, rows are ordered by a
    seeded hash of the keyword id, so a rerun with the same seed is identical.
    """
    counts = {r["mood"]: r["n"] for r in single.groupBy("mood").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    n_test = math.ceil(test_share * n)
    q_test = largest_remainder(n_test, counts)
    rest = {k: counts[k] - q_test[k] for k in counts}
    n_val = math.ceil(val_share * (n - n_test))
    q_val = largest_remainder(n_val, rest)
    keyed = single.select("keyword_id", "mood", F.xxhash64(F.lit(seed), F.col("keyword_id")).alias("_h"))
    ranked = positions_within(keyed, ["mood"], ["_h", "keyword_id"], out="_p", start=0)
    qt = F.create_map(*[x for k in counts for x in (F.lit(k), F.lit(q_test[k]))])
    qv = F.create_map(*[x for k in counts for x in (F.lit(k), F.lit(q_val[k]))])
    t, v = qt[F.col("mood")], qv[F.col("mood")]
    split = F.when(F.col("_p") < t, "test").when(F.col("_p") < t + v, "validation").otherwise("train")
    return ranked.select("keyword_id", "mood", split.alias("split"))


# --- embeddings ----------------------------------------------------------------------------


def embed_names(df: DataFrame, name_col: str = "keyword_name", dims: int = 512) -> DataFrame:
    """Unit-length hashed character 2- and 3-gram embedding of each name (``embedding``).

    A deterministic, model-free text embedding computed in the JVM; names too short
    for any n-gram get a zero vector.
    """
    chars = df.withColumn("_chars", F.split(F.concat(F.lit(" "), F.lower(F.col(name_col)), F.lit(" ")), ""))
    g2 = NGram(n=2, inputCol="_chars", outputCol="_g2").transform(chars)
    g3 = NGram(n=3, inputCol="_chars", outputCol="_g3").transform(g2)
    grams = g3.withColumn("_grams", F.concat(F.col("_g2"), F.col("_g3")))
    tf = HashingTF(numFeatures=dims, inputCol="_grams", outputCol="_tf").transform(grams)
    unit = Normalizer(p=2.0, inputCol="_tf", outputCol="_unit").transform(tf)
    return unit.withColumn("embedding", vector_to_array("_unit")).drop("_chars", "_g2", "_g3", "_grams", "_tf", "_unit")


def predict_with_model(df: DataFrame, make_predictor, name_col: str = "keyword_name",
                       batch_size: int = 128) -> DataFrame:
    """Embed names with a caller-supplied model through ``predict_batch_udf``.

    ``make_predictor()`` returns a function from a NumPy array of strings to an
    ``(n, d)`` array; outputs are L2-normalized here.
    """
    from pyspark.ml.functions import predict_batch_udf

    def loader():
        fn = make_predictor()

        def run(texts):
            out = np.asarray(fn(texts), dtype=float)
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return out / np.where(norms > 0, norms, 1.0)

        return run

    udf = predict_batch_udf(loader, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    return df.withColumn("embedding", udf(F.col(name_col)))


# --- scaling -------------------------------------------------------------------------------


@dataclass
class RobustScaler:
    median: list[float]
    scale: list[float]

    def transform(self, df: DataFrame, col: str = "embedding") -> DataFrame:
        med = F.array(*[F.lit(float(x)) for x in self.median])
        sc = F.array(*[F.lit(float(x)) for x in self.scale])
        return df.withColumn(col, F.zip_with(F.zip_with(F.col(col), med, lambda x, m: x - m), sc,
                                             lambda y, s: y / s))


def fit_robust_scaler(train: DataFrame, col: str = "embedding") -> RobustScaler:
    """Per-dimension median and interquartile range of training rows (zero range -> 1).

    Exact interpolated percentiles; the training set is the hand-labelled table.
    """
    long = train.select(F.posexplode(col).alias("d", "v"))
    q = long.groupBy("d").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()
    q = sorted((r["d"], r["q"]) for r in q)
    med = [x[1][1] for x in q]
    iqr = [x[1][2] - x[1][0] for x in q]
    return RobustScaler(med, [s if s != 0 else 1.0 for s in iqr])


# --- models ----------------------------------------------------------------------------------


#: Labelled rows per task of a fit. A solver runs one job per step, so that many tasks of a few rows each would cost
#: far more than the arithmetic.
TASK_ROWS = 2000


def for_fitting(rows: DataFrame) -> DataFrame:
    """Labelled rows, cached in as few partitions as their number needs, in unchanged order."""
    return rows.coalesce(max(1, math.ceil(rows.count() / TASK_ROWS))).cache()


def _vec(df: DataFrame, col: str = "embedding") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(col)))


def _class_weights(train: DataFrame, n_classes: int) -> DataFrame:
    n = train.count()
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    return train.join(F.broadcast(per), "label").withColumn(
        "weight", F.lit(float(n)) / (F.lit(float(n_classes)) * F.col("_c"))).drop("_c")


@dataclass
class Fitted:
    name: str
    names: list[str]
    predict: object = field(repr=False)  # DataFrame(keyword_id, embedding, ...) -> + pred_index, prob vector


def _out(df: DataFrame, names: list[str]) -> DataFrame:
    """Standard prediction columns from ``pred_index`` and a probability array."""
    return df.withColumn("predicted", label_name(names, F.col("pred_index"))).withColumn(
        "probability", F.col("probs")[F.col("pred_index").cast("int")])


MAX_REFERENCE_ROWS = 200_000


def reference_rows(train: DataFrame, *more: str) -> list:
    """The labelled rows, with the columns ``more``, for work that needs all of them at once.

    Hand labels are bounded by human labelling; the count is checked before the
    rows leave the executors, so an unexpectedly large set fails loudly.
    """
    n = train.count()
    if n > MAX_REFERENCE_ROWS:
        raise ValueError(f"{n} labelled rows exceed the limit of {MAX_REFERENCE_ROWS}")
    return train.select("embedding", "label", *more).collect()


def nearest(queries: np.ndarray, x: np.ndarray, k: int, block: int = 1024) -> np.ndarray:
    """Rows of ``x`` nearest to each query, equal distances in row order.

    Distances come from a matrix product over ``block`` queries at a time, which bounds the
    memory to that many rows of distances.
    """
    norms = (x ** 2).sum(axis=1)
    found = []
    for at in range(0, len(queries), block):
        q = queries[at:at + block]
        # Rounding hides the noise of the product, so that equal distances stay equal.
        d = ((q ** 2).sum(axis=1)[:, None] + norms - 2 * q @ x.T).round(9)
        last = np.partition(d, k - 1, axis=1)[:, k - 1] if k < len(x) else np.full(len(q), np.inf)
        near = [np.flatnonzero(row <= most) for row, most in zip(d, last)]
        found.append(np.array([at[np.argsort(row[at], kind="stable")[:k]] for row, at in zip(d, near)]))
    return np.concatenate(found)


def fit_knn(train: DataFrame, names: list[str], k: int = 5) -> Fitted:
    """Exact k nearest neighbours against the (bounded) training matrix, equal votes."""
    rows = reference_rows(train)
    x = np.array([r["embedding"] for r in rows], dtype=float)
    y = np.array([int(r["label"]) for r in rows])
    n_cls = len(names)

    def predict(df: DataFrame) -> DataFrame:
        schema = T.StructType(df.schema.fields + [
            T.StructField("pred_index", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])

        def run(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                q = np.stack(pdf["embedding"].to_numpy())
                nn = nearest(q, x, k)
                votes = np.zeros((len(q), n_cls))
                for j in range(nn.shape[1]):
                    np.add.at(votes, (np.arange(len(q)), y[nn[:, j]]), 1.0)
                pred = votes.argmax(axis=1)
                pdf = pdf.copy()
                pdf["pred_index"] = pred.astype(float)
                pdf["probs"] = list(votes / nn.shape[1])
                yield pdf

        return _out(df.mapInPandas(run, schema), names)

    return Fitted("knn", names, predict)


def _ml_predict(model, names, df: DataFrame, prob_col: str = "probability") -> DataFrame:
    out = model.transform(_vec(df))
    return _out(out.withColumn("pred_index", F.col("prediction"))
                .withColumn("probs", vector_to_array(prob_col))
                .drop("features", "rawPrediction", "probability", "prediction"), names)


def fit_naive_bayes(train: DataFrame, names: list[str]) -> Fitted:
    model = NaiveBayes(modelType="gaussian").fit(_vec(train))
    return Fitted("naive_bayes", names, lambda df: _ml_predict(model, names, df))


def fit_logistic(train: DataFrame, names: list[str]) -> Fitted:
    n = train.count()
    weighted = _class_weights(train, len(names))
    # C = 1 on a summed loss is regParam = 1 / n on Spark's mean loss; tolerance 1e-4 as the
    # usual lbfgs default for this model.
    lr = LogisticRegression(weightCol="weight", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            maxIter=1000, tol=1e-4, family="multinomial", standardization=False)
    model = lr.fit(_vec(weighted))
    return Fitted("logistic", names, lambda df: _ml_predict(model, names, df))


def fit_mlp(train: DataFrame, names: list[str], seed: int = 42) -> Fitted:
    d = len(train.select("embedding").first()["embedding"])
    mlp = MultilayerPerceptronClassifier(layers=[d, 128, 64, len(names)], maxIter=500, tol=1e-4, seed=seed)
    model = mlp.fit(_vec(train))
    return Fitted("mlp", names, lambda df: _ml_predict(model, names, df))


#: Parts of the training rows of which each gets its margins from the others.
CALIBRATION_FOLDS = 5


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function; arguments beyond 500 count as 500."""
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_sigmoid(margin: np.ndarray, is_class: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and shift for which ``sigmoid(slope * margin + shift)`` is the likeliest probability of the class.

    Targets are drawn slightly in from 0 and 1, by the number of rows, so that margins which
    separate the class perfectly still give a finite slope.  The slope is never negative: margins
    that run against the class say nothing, and all rows then get its share.
    """
    yes = int(is_class.sum())
    no = len(is_class) - yes
    target = np.where(is_class, (yes + 1) / (yes + 2), 1 / (no + 2))
    x = np.column_stack([margin, np.ones(len(margin))])

    def loss(at: np.ndarray) -> float:
        z = x @ at
        return float((np.logaddexp(0, z) - target * z).sum())

    found = np.array([0.0, math.log((yes + 1) / (no + 1))])
    for _ in range(rounds):
        p = sigmoid(x @ found)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-10 * np.eye(2), x.T @ (p - target))
        size = 1.0
        while size > 1e-8 and loss(found - size * step) > loss(found):
            size /= 2
        found = found - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    if found[0] < 0:
        share = target.mean()
        return 0.0, math.log(share / (1 - share))
    return float(found[0]), float(found[1])


def fit_svm(train: DataFrame, names: list[str], n_features: int = 512, seed: int = 42) -> Fitted:
    """Class-balanced RBF kernel SVM, approximated: least-squares SVM on random Fourier features.

    gamma = 1 / (d * Var(X_train)) maps each embedding to ``n_features`` random
    Fourier features (Rahimi and Recht, 2007).  Each class gets a one-vs-rest
    least-squares SVM (Suykens and Vandewalle, 1999) with targets +1/-1 and the
    balanced class weight ``n / (classes * n_class)`` per row; all classes share one
    weighted Gram matrix, summed by Spark from one partial per partition, so the
    fit is one pass over the training rows and a small solve on the driver.

    Probabilities are calibrated (Platt, 1999): the matrices are summed per fold, so that
    each training row gets margins from the other folds' rows alone.  A sigmoid per class
    is fitted to those, and the sigmoids of a row are scaled to sum to 1.
    """
    stats = train.select(F.posexplode("embedding").alias("_d", "_x")).agg(
        F.var_pop("_x").alias("var"), F.max("_d").alias("d")).first()
    d = int(stats["d"]) + 1
    var = float(stats["var"] or 0.0) or 1.0
    gamma = 1.0 / (d * var)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(d, n_features))
    b = rng.uniform(0.0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)
    n_cls = len(names)

    def features_of(emb: np.ndarray) -> np.ndarray:
        z = scale * np.cos(emb @ w + b)
        return np.hstack([z, np.ones((len(z), 1))])

    def partial(batches):
        g = np.zeros((CALIBRATION_FOLDS, n_features + 1, n_features + 1))
        r = np.zeros((CALIBRATION_FOLDS, n_features + 1, n_cls))
        for pdf in batches:
            for fold, rows in pdf.groupby("fold"):
                z = features_of(np.stack(rows["embedding"].to_numpy()))
                wt = rows["weight"].to_numpy(dtype=float)
                y = -np.ones((len(z), n_cls))
                y[np.arange(len(z)), rows["label"].to_numpy(dtype=int)] = 1.0
                zw = z * wt[:, None]
                g[fold] += z.T @ zw
                r[fold] += zw.T @ y
        yield pd.DataFrame({"fold": range(CALIBRATION_FOLDS), "g": [x.ravel() for x in g], "r": [x.ravel() for x in r]})

    # Rows with the same embedding share a fold, so a repeated row never judges itself.
    fold = F.pmod(F.xxhash64("embedding"), F.lit(CALIBRATION_FOLDS)).cast("int").alias("fold")
    weighted = _class_weights(train, n_cls).select("embedding", "label", "weight", fold)
    sums = weighted.mapInPandas(partial, "fold int, g array<double>, r array<double>").groupBy("fold").agg(
        array_sum_agg(F.col("g")).alias("g"), array_sum_agg(F.col("r")).alias("r")).orderBy("fold").collect()
    g = np.array([s["g"] for s in sums], dtype=float).reshape(-1, n_features + 1, n_features + 1)
    r = np.array([s["r"] for s in sums], dtype=float).reshape(-1, n_features + 1, n_cls)
    ridge = np.eye(n_features + 1) * (1.0 / max(train.count(), 1))
    ridge[-1, -1] = 0.0  # the bias is not regularized

    def solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(gram + ridge, target, rcond=None)[0]

    coef = solve(g.sum(axis=0), r.sum(axis=0))
    rows = reference_rows(train.select("embedding", "label", fold), "fold")
    margins, labels = np.zeros((len(rows), n_cls)), np.array([int(x["label"]) for x in rows])
    folds = np.array([x["fold"] for x in rows])
    for f in np.unique(folds):
        own = np.flatnonzero(folds == f)
        margins[own] = features_of(np.array([rows[i]["embedding"] for i in own], dtype=float)) @ solve(
            g.sum(axis=0) - g[f], r.sum(axis=0) - r[f])
    slope, shift = np.array([fit_sigmoid(margins[:, c], labels == c) for c in range(n_cls)]).T

    def predict(df: DataFrame) -> DataFrame:
        schema = T.StructType(df.schema.fields + [
            T.StructField("pred_index", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])

        def run(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                m = features_of(np.stack(pdf["embedding"].to_numpy())) @ coef
                e = sigmoid(slope * m + shift)
                pdf = pdf.copy()
                pdf["pred_index"] = m.argmax(axis=1).astype(float)
                pdf["probs"] = list(e / e.sum(axis=1, keepdims=True))
                yield pdf

        return _out(df.mapInPandas(run, schema), names)

    return Fitted("svm", names, predict)


def fit_majority(train: DataFrame, names: list[str]) -> Fitted:
    counts = {int(r["label"]): r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    top = sorted(counts, key=lambda c: (-counts[c], c))[0]
    probs = [counts.get(i, 0) / total for i in range(len(names))]

    def predict(df: DataFrame) -> DataFrame:
        return _out(df.withColumn("pred_index", F.lit(float(top)))
                    .withColumn("probs", F.array(*[F.lit(p) for p in probs])), names)

    return Fitted("majority", names, predict)


def fit_prior(train: DataFrame, names: list[str], seed: int = 7) -> Fitted:
    """Draw a class with probability equal to its training share (seeded per keyword)."""
    counts = {int(r["label"]): r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    probs = [counts.get(i, 0) / total for i in range(len(names))]
    cum = list(np.cumsum(probs))

    def predict(df: DataFrame) -> DataFrame:
        u = (F.abs(F.xxhash64(F.lit(seed), F.col("keyword_id"))) % F.lit(1_000_000)) / F.lit(1_000_000.0)
        idx = F.lit(float(len(names) - 1))
        for i in reversed(range(len(names))):
            idx = F.when(u < F.lit(cum[i]), F.lit(float(i))).otherwise(idx)
        return _out(df.withColumn("pred_index", idx).withColumn("probs", F.array(*[F.lit(p) for p in probs])), names)

    return Fitted("prior", names, predict)


FITTERS = {
    "knn": fit_knn, "svm": fit_svm, "naive_bayes": fit_naive_bayes, "logistic": fit_logistic,
    "mlp": fit_mlp, "majority": fit_majority, "prior": fit_prior,
}


def fit(name: str, train: DataFrame, names: list[str]) -> Fitted:
    return FITTERS[name](train, names)


# --- metrics ---------------------------------------------------------------------------------


def metrics(pred: DataFrame, truth: str = "mood", predicted: str = "predicted") -> DataFrame:
    """Accuracy and macro precision, recall and F1 over classes in truth or prediction."""
    per = per_class(pred, truth, predicted)
    acc = pred.agg(F.count(F.lit(1)).alias("rows"),
                   F.avg(F.when(F.col(truth) == F.col(predicted), 1.0).otherwise(0.0)).alias("accuracy"))
    macro = per.agg(F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
                    F.avg("f1").alias("macro_f1"))
    return acc.join(F.broadcast(macro), how="left").select(
        F.col("rows").cast("long"), F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("macro_precision", F.lit(0.0)).alias("macro_precision"),
        F.coalesce("macro_recall", F.lit(0.0)).alias("macro_recall"),
        F.coalesce("macro_f1", F.lit(0.0)).alias("macro_f1"))


def per_class(pred: DataFrame, truth: str = "mood", predicted: str = "predicted") -> DataFrame:
    t = pred.groupBy(F.col(truth).alias("label")).agg(F.count(F.lit(1)).alias("support"))
    p = pred.groupBy(F.col(predicted).alias("label")).agg(F.count(F.lit(1)).alias("_pc"))
    tp = pred.where(F.col(truth) == F.col(predicted)).groupBy(F.col(truth).alias("label")).agg(
        F.count(F.lit(1)).alias("_tp"))
    j = t.join(p, "label", "full").join(tp, "label", "left").na.fill(0, ["support", "_pc", "_tp"])
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pc")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    return j.select("label", prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
                    f1.cast("double").alias("f1"), F.col("support").cast("long"))


def per_class_report(pred: DataFrame, truth: str = "mood", predicted: str = "predicted") -> DataFrame:
    per = per_class(pred, truth, predicted)
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.cast("long").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
                       total.cast("long").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def confusion_matrix(pred: DataFrame, truth: str = "mood", predicted: str = "predicted") -> DataFrame:
    classes = pred.select(F.col(truth).alias("c")).union(pred.select(F.col(predicted).alias("c"))).distinct()
    # At most (number of moods)^2 cells.
    grid = classes.select(F.col("c").alias("true_mood")).join(
        F.broadcast(classes.select(F.col("c").alias("predicted_mood"))), how="inner")
    counts = pred.groupBy(F.col(truth).alias("true_mood"), F.col(predicted).alias("predicted_mood")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["true_mood", "predicted_mood"], "left").select(
        "true_mood", "predicted_mood", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def error_analysis(pred: DataFrame, truth: str = "mood", predicted: str = "predicted", top: int = 10) -> DataFrame:
    n = pred.count()
    errs = pred.where(F.col(truth) != F.col(predicted))
    n_err = errs.count()
    g = errs.groupBy(F.col(truth).alias("true_mood"), F.col(predicted).alias("predicted_mood")).agg(
        F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("true_mood"), F.asc("predicted_mood")]
    topk = g.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "true_mood", "predicted_mood", "count",
                       F.lit(n_err / n if n else 0.0).alias("error_rate"))


def stand_in_predictions(single: DataFrame) -> DataFrame:
    """Deterministic stand-in predictions: the mood at ``keyword_id mod 7`` alphabetically."""
    alpha = sorted(K.MOODS)
    return single.select("keyword_id", "mood", label_name(alpha, F.pmod(F.col("keyword_id"), F.lit(7))).alias("predicted"))


# --- model selection -------------------------------------------------------------------------


def _accuracy_and_f1(pred: DataFrame) -> tuple[float, float]:
    """Of the predictions, which are made once although the metrics read them several times."""
    pairs = pred.select("mood", "predicted").cache()
    found = metrics(pairs).first()
    pairs.unpersist()
    return float(found["accuracy"]), float(found["macro_f1"])


def leaderboard(splits: DataFrame, names: list[str], models: list[str] = MODELS) -> DataFrame:
    """Train and validation accuracy / macro F1 for every model, unscaled and robust-scaled."""
    spark = splits.sparkSession
    train0 = for_fitting(with_label(splits.where(F.col("split") == "train"), names))
    val0 = for_fitting(splits.where(F.col("split") == "validation"))
    scaler = fit_robust_scaler(train0)
    variants = {"unscaled": (train0, val0), "scaled": (scaler.transform(train0).cache(), scaler.transform(val0).cache())}

    def scores(model: str, scaling: str) -> tuple:
        tr, va = variants[scaling]
        fitted = fit(model, tr, names)
        return model, scaling, *_accuracy_and_f1(fitted.predict(tr)), *_accuracy_and_f1(fitted.predict(va))

    # The fits are independent chains of small jobs, which leave most cores idle one after another.
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        rows = list(pool.map(scores, models * 2, ["unscaled"] * len(models) + ["scaled"] * len(models)))
    return spark.createDataFrame(rows, "model string, scaling string, train_accuracy double, train_f1 double, "
                                       "val_accuracy double, val_f1 double")


def best_model(board: DataFrame) -> DataFrame:
    real = board.where((F.col("scaling") == "scaled") & ~F.col("model").isin(BASELINES))
    top = real.orderBy(F.desc("val_f1"), F.asc("model")).limit(1)
    return top.select("model", "train_f1", "val_f1", ((F.col("train_f1") - F.col("val_f1")) > 0.15).alias("overfit"))


def scaling_impact(board: DataFrame) -> DataFrame:
    piv = board.where(F.col("model").isin(REAL_MODELS)).groupBy("model").pivot("scaling", ["scaled", "unscaled"]).agg(
        F.first("val_f1"))
    base = board.where(F.col("model").isin(BASELINES)).agg(F.max("val_f1").alias("best_baseline_f1"))
    return piv.join(F.broadcast(base), how="inner").select(
        "model", F.col("scaled").alias("scaled_f1"), F.col("unscaled").alias("unscaled_f1"),
        (F.col("scaled") - F.col("unscaled")).alias("delta"), "best_baseline_f1")


def cross_validate(rows: DataFrame, names: list[str], model: str, folds: int = 10, seed: int = 17) -> DataFrame:
    """Shuffled, unstratified k-fold accuracy; the scaler is fitted inside each fold."""
    spark = rows.sparkSession
    order = global_positions(rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("keyword_id"))),
                             ["_h", "keyword_id"], out="_p")
    keyed = for_fitting(with_label(order.withColumn("fold", (F.col("_p") % folds).cast("int")), names))

    def score(k: int) -> tuple[int, int, float]:
        tr = keyed.where(F.col("fold") != k)
        te = keyed.where(F.col("fold") == k)
        sc = fit_robust_scaler(tr)
        scaled = sc.transform(tr).cache()
        f = fit(model, scaled, names)
        scaled.unpersist()
        m = metrics(f.predict(sc.transform(te))).first()
        return k, int(m["rows"]), float(m["accuracy"])

    with ThreadPoolExecutor(max_workers=5) as pool:
        out = list(pool.map(score, range(folds)))
    accs = [a for _, _, a in out]
    mean = float(np.mean(accs)) if accs else 0.0
    std = float(np.std(accs)) if accs else 0.0
    return spark.createDataFrame([(k, n, a, mean, std) for k, n, a in out],
                                 "fold int, rows bigint, accuracy double, mean double, std double")


def knn_k_sweep(splits: DataFrame, names: list[str], k_max: int = 20) -> DataFrame:
    """Train and validation accuracy of k-NN voting for k = 1..k_max (one neighbour table)."""
    train = with_label(splits.where(F.col("split") == "train"), names)
    rows = reference_rows(train)
    x = np.array([r["embedding"] for r in rows], dtype=float)
    y = np.array([int(r["label"]) for r in rows])
    n_cls = len(names)
    queries = with_label(splits.where(F.col("split").isin("train", "validation")), names)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            q = np.stack(pdf["embedding"].to_numpy())
            nn = nearest(q, x, k_max)
            truth = pdf["label"].to_numpy().astype(int)
            recs = []
            for k in range(1, min(k_max, nn.shape[1]) + 1):
                votes = np.zeros((len(q), n_cls))
                for j in range(k):
                    np.add.at(votes, (np.arange(len(q)), y[nn[:, j]]), 1.0)
                hit = (votes.argmax(axis=1) == truth).astype(float)
                for s, h in zip(pdf["split"].to_numpy(), hit):
                    recs.append((k, s, h))
            yield pd.DataFrame(recs, columns=["k", "split", "hit"])

    hits = queries.select("split", "embedding", "label").mapInPandas(run, "k int, split string, hit double")
    return hits.groupBy("k").agg(
        F.avg(F.when(F.col("split") == "train", F.col("hit"))).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "validation", F.col("hit"))).alias("val_accuracy"),
    ).orderBy("k")


def embedding_projection(labelled: DataFrame) -> DataFrame:
    """Two linear coordinates (PCA) per labelled embedding."""
    from pyspark.ml.feature import PCA

    model = PCA(k=2, inputCol="features", outputCol="_xy").fit(_vec(labelled))
    out = model.transform(_vec(labelled)).withColumn("_xy", vector_to_array("_xy"))
    return out.select("keyword_id", "mood", F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"))


def inferred_moods(fitted: Fitted, scaler: RobustScaler, unlabeled: DataFrame, floor: float = 0.05) -> DataFrame:
    """Mood probabilities >= ``floor`` (rounded to 3 places) for unlabeled names; lower-case moods."""
    scored = fitted.predict(scaler.transform(unlabeled))
    names = fitted.names
    cells = F.arrays_zip(F.array(*[F.lit(n.lower()) for n in names]).alias("mood"), F.col("probs").alias("p"))
    return scored.select("keyword_name", F.explode(cells).alias("c")).where(F.col("c.p") >= floor).select(
        "keyword_name", F.col("c.mood").alias("mood"), F.bround(F.col("c.p"), 3).alias("probability"))
