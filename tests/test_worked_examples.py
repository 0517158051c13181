"""Hand-computed cases for the boundaries of each operator, on small rows built here.

Expected values are worked out from the formulas, not produced by running the code.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from cinetaste.operators import details as DT
from cinetaste.operators import features as FE
from cinetaste.operators import moods as MO
from cinetaste.operators import profiles as PR
from cinetaste.operators import state as ST
from cinetaste.sources import catalog as SC


def films(spark, rows):
    """Films from partial dicts; unnamed columns are null."""
    names = [f.name for f in SC.FILMS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SC.FILMS)


def test_tfidf_smoothed_idf_and_l2_rows(spark):
    f = films(spark, [{"film_id": 1}, {"film_id": 2}, {"film_id": 3}])
    fk = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (99, 10)], SC.FILM_KEYWORDS)
    got = {(r.film_id, r.keyword_id): r.weight for r in FE.keyword_tfidf(f, fk).collect()}
    assert got[(1, 10)] == pytest.approx(0.605349, abs=1e-6)
    assert got[(1, 20)] == pytest.approx(0.795961, abs=1e-6)
    assert got[(2, 10)] == pytest.approx(1.0)
    assert set(got) == {(1, 10), (1, 20), (2, 10)}  # film 99 is not in the catalog


def test_decade_slots(spark):
    dates = ["1899-12-31", "1900", "2029-01-01", "2030-01-01", "99", None, "19?5", "0000-00-00", "TBA"]
    f = films(spark, [{"film_id": i, "release_date": d} for i, d in enumerate(dates)])
    got = {r.film_id: r.slot for r in FE.decade_onehot(f).collect()}
    assert [got[i] for i in range(len(dates))] == [13, 0, 12, 14, 14, 14, 14, 13, 14]


def test_runtime_norm_nulls_negatives_and_cap(spark):
    f = films(spark, [{"film_id": i, "runtime": r} for i, r in enumerate([None, -5, 90, 400, 0])])
    got = {r.film_id: r.runtime_score for r in FE.runtime_norm(f).collect()}
    assert [got[i] for i in range(5)] == [0.0, 0.0, 0.25, 1.0, 0.0]


def test_bayesian_quality(spark):
    rows = [(1, 0, 0.0), (2, 1, 10.0), (3, 10, 5.0), (4, 100, 9.0), (5, None, None)]
    f = films(spark, [{"film_id": i, "vote_count": v, "vote_average": a} for i, v, a in rows])
    got = {r.film_id: r.quality for r in FE.bayesian_quality(f).collect()}
    assert got[1] == pytest.approx(0.622642, abs=1e-6)
    assert got[2] == pytest.approx(0.698113, abs=1e-6)
    assert got[3] == pytest.approx(0.0, abs=1e-9)
    assert got[4] == pytest.approx(1.0)
    assert got[5] == pytest.approx(got[1])  # nulls count as no votes


def test_multi_label_weights_are_rounded_shares(spark):
    labels = spark.createDataFrame(
        [(1, "grief", None, "Sad, Afraid,Angry", "multi", None, None),
         (2, "party", None, "Happy", "single", None, None),
         (3, "misc", None, None, "none", None, None)], SC.KEYWORD_LABELS)
    got = {(r.keyword_name, r.mood): r.weight for r in MO.keyword_label_weights(labels).collect()}
    assert got == {("grief", "sad"): 0.33, ("grief", "afraid"): 0.33, ("grief", "angry"): 0.33,
                   ("party", "happy"): 1.0}


def test_genre_signal_counts_empty_rule_in_divisor(spark):
    genres = spark.createDataFrame([(1, "Comedy", {"happy": 0.8, "surprised": 0.2}), (2, "Odd", {}),
                                    (3, "Unruled", None)], SC.GENRES)
    f = films(spark, [{"film_id": 1}, {"film_id": 2}])
    fg = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 3)], SC.FILM_GENRES)
    got = {r.film_id: r.genre_moods for r in MO.genre_mood_signal(f, fg, genres).collect()}
    assert got[1] == pytest.approx([0.4, 0.0, 0.1, 0.0, 0.0, 0.0, 0.0])
    assert got[2] == pytest.approx([0.0] * 7)  # only an unmapped genre


def _ts(day):
    return dt.datetime(2024, 1, day)


def actions(spark, rows):
    """Action-log rows from partial dicts (made up for the test); other fields are null."""
    names = [f.name for f in SC.USER_ACTIONS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SC.USER_ACTIONS)


def test_watch_remove_dismisses_and_mark_watched_does_not(spark):
    log = actions(spark, [
        {"event_id": 1, "user_id": 1, "ts": _ts(1), "ingested_at": _ts(1), "action": "watch_add", "film_id": 7},
        {"event_id": 2, "user_id": 1, "ts": _ts(2), "ingested_at": _ts(2), "action": "watch_remove", "film_id": 7},
        {"event_id": 3, "user_id": 2, "ts": _ts(1), "ingested_at": _ts(1), "action": "watch_add", "film_id": 7},
        {"event_id": 4, "user_id": 2, "ts": _ts(2), "ingested_at": _ts(2), "action": "mark_watched",
         "film_id": 7, "rating": 80, "moods": ["Happy"]},
        {"event_id": 4, "user_id": 2, "ts": _ts(2), "ingested_at": _ts(3), "action": "mark_watched",
         "film_id": 7, "rating": 80, "moods": ["Happy"]},
        {"event_id": 5, "user_id": 3, "ts": _ts(1), "ingested_at": _ts(1), "action": "rate", "film_id": 7,
         "rating": 101},
    ])
    eff = ST.effects(log)
    dismissed = {(r.user_id, r.film_id) for r in ST.current_dismissed(eff).collect()}
    ratings = {(r.user_id, r.film_id): r.rating for r in ST.current_ratings(eff).collect()}
    listed = ST.watchlist_state(eff).collect()
    assert dismissed == {(1, 7)}
    assert ratings == {(2, 7): 80}  # the out-of-range rating is rejected
    assert listed == []
    assert eff.where("effect = 'reject'").count() == 1
    assert ST.action_effects(log).where("event_id = 4").count() == 3  # the redelivered copy counts once


def test_late_event_does_not_override_newer_rating(spark):
    log = actions(spark, [
        {"event_id": 10, "user_id": 1, "ts": _ts(5), "ingested_at": _ts(5), "action": "rate", "film_id": 1,
         "rating": 90},
        {"event_id": 11, "user_id": 1, "ts": _ts(2), "ingested_at": _ts(9), "action": "rate", "film_id": 1,
         "rating": 10},
    ])
    assert [r.rating for r in ST.current_ratings(ST.effects(log)).collect()] == [90]


def test_fingerprint_string(spark):
    ratings = spark.createDataFrame([(1, 10, 20), (1, 9, 90)], "user_id long, film_id long, rating int")
    moods = spark.createDataFrame([(1, 9, "Sad"), (1, 9, "Happy")], "user_id long, film_id long, mood string")
    dismissed = spark.createDataFrame([(1, 3, _ts(1))], "user_id long, film_id long, dismissed_at timestamp")
    got = PR.profile_fingerprint(ratings, moods, dismissed).collect()
    assert got[0].fingerprint == hashlib.md5(b"9:9010:209:Happy,Sadd:3").hexdigest()


def test_merge_crew_keeps_first_seen_jobs(spark):
    crew = [{"id": 5, "name": "Ann", "job": "Writer", "department": "W", "popularity": 1.0, "profile_path": None},
            {"id": 5, "name": "Ann", "job": "Director", "department": "D", "popularity": 1.0, "profile_path": None},
            {"id": 5, "name": "Ann", "job": "Writer", "department": "W", "popularity": 1.0, "profile_path": None},
            {"id": 6, "name": "Bo", "job": "", "department": "X", "popularity": None, "profile_path": None}]
    docs = spark.createDataFrame([(1, crew)], "film_id long, credits_crew array<struct<id:bigint,name:string,"
                                              "job:string,department:string,popularity:double,"
                                              "profile_path:string>>")
    docs = docs.select("film_id", F.struct(F.array().cast("array<struct<id:bigint,name:string,character:string,"
                                                          "order:int,profile_path:string>>").alias("cast"),
                                           F.col("credits_crew").alias("crew")).alias("credits"))
    out = DT.merge_crew(docs).collect()
    jobs = {r.person_id: r.jobs for r in out}
    assert jobs[5] == "Writer, Director"
    assert jobs[6] == ""


def test_inferred_moods_keep_probabilities_from_five_percent_rounded(spark):
    from pyspark.sql import types as T

    from cinetaste.operators.classify import Fitted, RobustScaler, inferred_moods

    names = ["Afraid", "Happy", "Sad"]
    probs = {"alpha": [0.0499, 0.05, 0.9001], "beta": [0.33349, 0.33351, 0.333]}

    def predict(df):
        lookup = F.create_map(*[x for k, v in probs.items() for x in (F.lit(k), F.array(*[F.lit(p) for p in v]))])
        return df.withColumn("probs", lookup[F.col("keyword_name")].cast(T.ArrayType(T.DoubleType())))

    unlabeled = spark.createDataFrame([("alpha", [0.0]), ("beta", [0.0])], "keyword_name string, embedding array<double>")
    got = {(r.keyword_name, r.mood): r.probability
           for r in inferred_moods(Fitted("stub", names, predict), RobustScaler([0.0], [1.0]), unlabeled).collect()}
    assert got == {("alpha", "happy"): 0.05, ("alpha", "sad"): 0.9,
                   ("beta", "afraid"): 0.333, ("beta", "happy"): 0.334, ("beta", "sad"): 0.333}


def test_card_runtime_text_and_rating_band(spark):
    df = spark.createDataFrame([(139, 2.0), (120, 2.01), (45, 8.0), (0, 8.01), (None, None), (-3, 10.0)],
                               "runtime int, vote_average double")
    got = [(r.t, r.b) for r in df.select(DT.runtime_text(F.col("runtime")).alias("t"),
                                         DT.rating_band(F.col("vote_average")).alias("b")).collect()]
    assert got == [("2h 19min", 1), ("2h 0min", 2), ("45 min", 4), (None, 5), (None, None), (None, 5)]
