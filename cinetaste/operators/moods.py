"""Seven-mood scores per film from genre rules, keyword labels and texts.

Mood vectors are ``array<double>`` in axis order (Happy, Interested, Surprised,
Sad, Disgusted, Afraid, Angry).  Seven moods is a fixed width, so per-film means
are seven scalar ``sum`` aggregates (whole-stage codegen) rather than a vector UDAF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.vectors import zeros

_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(c, _WS, "")


def _mood_mean(df: DataFrame, key: str, weight_of, out: str) -> DataFrame:
    """Per ``key``: for each mood, the summed ``weight_of(mood)`` over rows / row count."""
    n = F.count(F.lit(1))
    return df.groupBy(key).agg(
        F.array(*[F.sum(F.coalesce(weight_of(m), F.lit(0.0))) / n for m in K.MOODS_LOWER]).alias(out)
    )


def genre_mood_signal(films: DataFrame, film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean genre rule over a film's mapped genres; an empty rule still counts."""
    mapped = genres.where(F.col("mood_weights").isNotNull()).select("genre_id", "mood_weights")
    edges = film_genres.join(F.broadcast(mapped), "genre_id")
    per_film = _mood_mean(edges, "film_id",
                          lambda m: F.try_element_at(F.col("mood_weights"), F.lit(m)), "_g")
    return films.select("film_id").join(per_film, "film_id", "left").select(
        "film_id", F.coalesce("_g", zeros(len(K.MOODS))).alias("genre_moods"))


def _type_rank() -> Column:
    return F.when(F.col("assignment_type") == "multi", F.lit(1)).otherwise(F.lit(0))


def keyword_label_weights(labels: DataFrame) -> DataFrame:
    """Mood weights of every hand-labelled keyword name.

    Single labels weigh 1; multi labels share ``round(1/n, 2)`` (half to even) among
    their comma-separated parts.  When several rows share a name, multi beats
    single and then the larger keyword id wins.
    """
    rows = labels.where(F.col("assignment_type").isin("single", "multi"))
    parts = F.transform(F.split(F.col("assigned_moods"), ","), lambda p: F.lower(strip_ws(p)))
    entries = (
        F.when(F.col("assignment_type") == "single",
               F.array(F.struct(F.lower(F.col("assigned_moods")).alias("mood"),
                                F.lit(1.0).alias("weight"))))
        .otherwise(F.transform(
            F.array_distinct(parts),
            lambda p: F.struct(p.alias("mood"),
                               F.bround(F.lit(1.0) / F.size(parts), 2).alias("weight"))))
    )
    winner = (
        rows.select("keyword_name", "keyword_id", _type_rank().alias("_t"), entries.alias("_e"))
        .groupBy("keyword_name")
        .agg(F.max_by("_e", F.struct("_t", "keyword_id")).alias("_e"))
    )
    return (
        winner.select("keyword_name", F.explode("_e").alias("e"))
        .select("keyword_name", F.col("e.mood").alias("mood"), F.col("e.weight").alias("weight"))
        .where(F.col("mood").isNotNull())
    )


def mood_map_vectors(weights: DataFrame, name_col: str = "keyword_name") -> DataFrame:
    """(name, mood, weight) rows folded into one 7-slot vector per name."""
    return weights.groupBy(name_col).agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("mood") == m, F.col("weight"))), F.lit(0.0))
                  for m in K.MOODS_LOWER]).alias("_mv")
    )


def keyword_mood_signal(films: DataFrame, film_keywords: DataFrame, keywords: DataFrame,
                        weights: DataFrame) -> DataFrame:
    """Mean mood weights over a film's keywords whose exact name carries a mood entry."""
    vecs = mood_map_vectors(weights).withColumnRenamed("keyword_name", "name")
    edges = (
        film_keywords.join(films.select("film_id"), "film_id", "left_semi")
        .join(keywords.select("keyword_id", "name"), "keyword_id")
        .join(vecs, "name")
    )
    per_film = _mood_mean(edges, "film_id", lambda m: F.col("_mv")[K.MOODS_LOWER.index(m)], "_k")
    return films.select("film_id").join(per_film, "film_id", "left").select(
        "film_id", F.coalesce("_k", zeros(len(K.MOODS))).alias("keyword_moods"))


def overview_texts(films: DataFrame) -> DataFrame:
    """Overview, a space and tagline, stripped; empty results dropped."""
    text = strip_ws(F.concat(F.coalesce("overview", F.lit("")), F.lit(" "),
                             F.coalesce("tagline", F.lit(""))))
    return films.select("film_id", text.alias("text")).where(F.col("text") != "")


def review_texts(films: DataFrame, reviews: DataFrame, max_chars: int = 500) -> DataFrame:
    """Stripped, truncated reviews of a film joined by spaces in review-id order."""
    kept = (
        reviews.join(films.select("film_id"), "film_id", "left_semi")
        .select("film_id", "review_id", strip_ws(F.col("content")).alias("t"))
        .where(F.col("t").isNotNull() & (F.col("t") != ""))
        .select("film_id", "review_id", F.substring("t", 1, max_chars).alias("t"))
    )
    return kept.groupBy("film_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("review_id", "t"))).getField("t"), " ")
        .alias("text"))


def combine_mood_signals(genre: DataFrame, keyword: DataFrame,
                         overview: DataFrame | None = None, reviews: DataFrame | None = None,
                         skip_text: bool = False) -> DataFrame:
    """Mix the four signals; the weights depend on which text signals are present.

    Reviews present (sum above 0): .5/.2/.2/.1 for reviews/overview/genre/keyword;
    else overview present: 0/.5/.3/.2; else 0/0/.6/.4.  Never renormalized.
    """
    z = zeros(len(K.MOODS))
    out = genre.join(keyword, "film_id", "left")
    if overview is not None and not skip_text:
        out = out.join(overview.select("film_id", F.col("scores").alias("_ov")), "film_id", "left")
    else:
        out = out.withColumn("_ov", F.lit(None).cast("array<double>"))
    if reviews is not None and not skip_text:
        out = out.join(reviews.select("film_id", F.col("scores").alias("_rv")), "film_id", "left")
    else:
        out = out.withColumn("_rv", F.lit(None).cast("array<double>"))
    g, k = F.coalesce("genre_moods", z), F.coalesce("keyword_moods", z)
    ov, rv = F.coalesce("_ov", z), F.coalesce("_rv", z)

    def total(v):
        return F.aggregate(v, F.lit(0.0), lambda a, x: a + x)

    def mix(w):
        return F.transform(
            F.arrays_zip(rv.alias("r"), ov.alias("o"), g.alias("g"), k.alias("k")),
            lambda e: F.lit(w[0]) * e["r"] + F.lit(w[1]) * e["o"] + F.lit(w[2]) * e["g"] + F.lit(w[3]) * e["k"],
        )

    vec = (
        F.when(total(rv) > 0, mix(K.MIX_WITH_REVIEWS))
        .when(total(ov) > 0, mix(K.MIX_WITH_OVERVIEW))
        .otherwise(mix(K.MIX_RULES_ONLY))
    )
    return out.select("film_id", vec.alias("mood_vec"))


# --- text emotion -----------------------------------------------------------------------

# English cue words by emotion, for words that tagged films say nothing about.
DEFAULT_LEXICON = {
    "joy": ["happy", "joy", "love", "delight", "fun", "laugh", "cheer", "wonderful", "funny", "celebrate"],
    "neutral": ["story", "life", "world", "discover", "journey", "explore", "learn", "history", "mystery", "life"],
    "surprise": ["surprise", "unexpected", "sudden", "twist", "shock", "astonish", "secret", "reveal"],
    "sadness": ["sad", "loss", "grief", "tragic", "lonely", "death", "mourn", "tears", "heartbreak"],
    "disgust": ["disgust", "gross", "corrupt", "vile", "filth", "rotten", "sick", "repulsive"],
    "fear": ["fear", "terror", "horror", "scared", "haunted", "dread", "nightmare", "danger", "threat"],
    "anger": ["anger", "rage", "revenge", "fury", "hate", "violent", "war", "fight", "betrayal"],
}


#: Weight of a cue word for its mood, as the logarithm of how much likelier the mood becomes.
CUE_WEIGHT = 2.0

#: Standard deviations by which a word's films must differ from all films before the word counts.
CLEAR_CASE = 4.0


def cue_words(spark, lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """``token, weights`` of a list of cue words, with one weight per mood."""
    moods: dict[str, set[str]] = {}
    for label, words in (lexicon or DEFAULT_LEXICON).items():
        for w in words:
            moods.setdefault(w, set()).add(K.EMOTION_TO_MOOD[label])
    rows = [(w, [CUE_WEIGHT if m in found else 0.0 for m in K.MOODS]) for w, found in sorted(moods.items())]
    return spark.createDataFrame(rows, "token string, weights array<double>")


def _words(texts: DataFrame) -> DataFrame:
    """``film_id, token``: the distinct lower-case words of each text."""
    words = F.array_distinct(F.split(F.lower(F.col("text")), r"[^\p{L}\p{N}']+"))
    return texts.select("film_id", F.explode(words).alias("token")).where(F.col("token") != "")


def learned_words(texts: DataFrame, tags: DataFrame, cues: DataFrame, prior_films: float = 10.0) -> DataFrame:
    """``token, weights``: what words say about moods, learned from the moods that users tagged films with.

    ``tags`` has ``film_id, mood``; every tagged film counts once, its tags as shares. A word's weight for
    a mood is the logarithm of the mood's share among films with the word over that among all films, drawn
    towards 0 by ``prior_films`` ordinary films. It is 0 unless the difference is clear, so texts that have
    nothing to do with moods teach nothing. ``cues`` fill in for words that were not learned.
    """
    tagged = tags.where(F.col("mood").isin(K.MOODS)).groupBy("film_id").agg(
        *[(F.count(F.when(F.col("mood") == m, 1)) / F.count(F.lit(1))).alias(m) for m in K.MOODS])
    usual = tagged.join(texts.select("film_id"), "film_id", "left_semi").agg(*[F.avg(m).alias(m) for m in K.MOODS]).first()
    found = _words(texts).distinct().join(tagged, "film_id").groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in K.MOODS])

    def weight(m: str) -> Column:
        p = usual[m] or 0.0
        if not 0 < p < 1:
            return F.lit(0.0)
        # Half a film and one unit of variance keep rare words from passing by chance.
        clear = F.abs(F.col(m) - F.col("n") * p) - 0.5 >= CLEAR_CASE * F.sqrt(F.col("n") * (p * (1 - p)) + 1)
        return F.when(clear, F.log((F.col(m) + prior_films * p) / ((F.col("n") + prior_films) * p))).otherwise(0.0)

    learned = found.select("token", F.array(*[weight(m) for m in K.MOODS]).alias("weights")).where(
        F.exists("weights", lambda w: w != 0))
    return learned.unionByName(cues.join(learned.select("token"), "token", "left_anti"))


def word_emotion_scores(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``film_id, scores``: mood probabilities from the weights of a text's distinct words.

    A text without any telling word gets zeros.
    """
    sums = _words(texts).join(words, "token").groupBy("film_id").agg(
        F.array(*[F.sum(F.col("weights")[i]) for i in range(len(K.MOODS))]).alias("_w"))
    powers = sums.select("film_id", F.transform("_w", lambda w: F.exp(w - F.array_max("_w"))).alias("_p"))
    total = F.aggregate("_p", F.lit(0.0), lambda a, x: a + x)
    scores = powers.select("film_id", F.transform("_p", lambda x: x / total).alias("_s"))
    return texts.select("film_id").join(scores, "film_id", "left").select(
        "film_id", F.coalesce("_s", zeros(len(K.MOODS))).alias("scores"))


def model_emotion_scores(texts: DataFrame, make_predictor, batch_size: int = 64) -> DataFrame:
    """Score texts with a caller-supplied batch model through ``predict_batch_udf``.

    ``make_predictor()`` must return a function mapping a NumPy array of strings to
    an ``(n, 7)`` array of mood scores in axis order; it is loaded once per
    executor Python worker and called on Arrow batches of ``batch_size`` texts.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    udf = predict_batch_udf(make_predictor, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size)
    return texts.select("film_id", udf(F.col("text")).alias("scores"))


def text_emotion_signal(films: DataFrame, reviews: DataFrame, words: DataFrame | None = None,
                        make_predictor=None) -> DataFrame:
    """Overview and review mood scores per film; films without text get zeros."""
    ov_t, rv_t = overview_texts(films), review_texts(films, reviews)
    if make_predictor is not None:
        ov, rv = model_emotion_scores(ov_t, make_predictor), model_emotion_scores(rv_t, make_predictor)
    else:
        ov, rv = word_emotion_scores(ov_t, words), word_emotion_scores(rv_t, words)
    z = zeros(len(K.MOODS))
    return (
        films.select("film_id")
        .join(ov.withColumnRenamed("scores", "_o"), "film_id", "left")
        .join(rv.withColumnRenamed("scores", "_r"), "film_id", "left")
        .select("film_id", F.coalesce("_o", z).alias("overview_moods"),
                F.coalesce("_r", z).alias("review_moods"))
    )


def film_mood_scores(genre: DataFrame, keyword: DataFrame) -> DataFrame:
    """Rules-only mix: 0.6 genre + 0.4 keyword (text signals absent)."""
    return combine_mood_signals(genre, keyword, skip_text=True)
