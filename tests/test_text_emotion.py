"""Words learned from mood tags, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from cinetaste.functions import constants as K
from cinetaste.operators import moods as MO
from cinetaste.plans import moods
from compare import data_dir


def films(related: bool, n: int = 700):
    """Texts and tags; with ``related`` texts, two of their twelve words go with the mood."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        mood = rng.choice(K.MOODS)
        telling = [f"{mood}ish{rng.randrange(5)}" for _ in range(2)] if related else []
        rows.append((i, " ".join([f"word{rng.randrange(200)}" for _ in range(10)] + telling), mood))
    return rows


def tables(spark, rows):
    return (spark.createDataFrame([r[:2] for r in rows], "film_id long, text string"),
            spark.createDataFrame([(r[0], r[2]) for r in rows], "film_id long, mood string"))


def hits(scores, rows) -> float:
    found = {r.film_id: r.scores for r in scores.collect()}
    return sum(max(found[i]) > 0 and K.MOODS[found[i].index(max(found[i]))] == mood for i, _, mood in rows) / len(rows)


def test_learned_words_beat_the_cue_words_on_other_films(spark):
    rows = films(related=True)
    texts, tags = tables(spark, rows[:500])
    unseen = tables(spark, rows[500:])[0]
    cues = MO.cue_words(spark)
    learned = hits(MO.word_emotion_scores(unseen, MO.learned_words(texts, tags, cues)), rows[500:])
    assert learned > 0.9 > hits(MO.word_emotion_scores(unseen, cues), rows[500:])


def test_unrelated_texts_teach_nothing(spark):
    texts, tags = tables(spark, films(related=False))
    cues = MO.cue_words(spark)
    assert MO.learned_words(texts, tags, cues).count() == cues.count()
    assert MO.learned_words(texts, tags.limit(0), cues).count() == cues.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_film_has_probabilities_or_zeros(spark, folder):
    found = moods.text_emotion_signal(spark, data_dir(folder)).collect()
    assert found and all(len(v) == 7 and (sum(v) == 0 or abs(sum(v) - 1) < 1e-9) for r in found for v in r[1:])
