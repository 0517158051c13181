"""Fixed vocabularies and parameters of the recommendation model."""

from __future__ import annotations

# The seven moods, in the order of the mood axis used by every mood vector.
MOODS = ["Happy", "Interested", "Surprised", "Sad", "Disgusted", "Afraid", "Angry"]
MOODS_LOWER = [m.lower() for m in MOODS]

# Model emotion labels mapped to mood-axis names (text emotion classifiers).
EMOTION_TO_MOOD = {
    "joy": "Happy",
    "neutral": "Interested",
    "surprise": "Surprised",
    "sadness": "Sad",
    "disgust": "Disgusted",
    "fear": "Afraid",
    "anger": "Angry",
}

# Ranking signals, in the order of the weight rows below.
SIGNALS = [
    "keyword", "mood", "genre", "director", "actor", "decade",
    "language", "runtime", "popularity", "quality", "contra",
]

# Experience tiers: (name, lowest rating count, weights in SIGNALS order).
TIERS = [
    ("cold", 0, [0, .35, 0, 0, 0, 0, 0, 0, 0, .65, 0]),
    ("few", 1, [.06, .20, .06, .04, .03, .02, .01, .01, .04, .50, .03]),
    ("mid", 10, [.10, .18, .12, .07, .06, .04, .02, .02, .07, .22, .10]),
    ("full", 50, [.12, .18, .15, .07, .07, .03, .03, .03, .08, .10, .14]),
]

# Thresholds tried, in order, by the adaptive mood filter.
MOOD_THRESHOLDS = [0.3, 0.2, 0.1, 0.0]

# Mood-signal mixing weights (reviews, overview, genre, keyword).
MIX_WITH_REVIEWS = (0.5, 0.2, 0.2, 0.1)
MIX_WITH_OVERVIEW = (0.0, 0.5, 0.3, 0.2)
MIX_RULES_ONLY = (0.0, 0.0, 0.6, 0.4)

DEFAULT_COUNTRY_NAME = "Switzerland"
DEFAULT_COUNTRY_CODE = "CH"
PAGE_SIZE = 20
MAX_PAGES = 10
MIN_VOTES = 50
LIKE_THRESHOLD = 50
DISLIKE_THRESHOLD = 30
WATCHLIST_WEIGHT = 0.3
SVD_COMPONENTS = 200
DECADE_WIDTH = 15
LANGUAGE_WIDTH = 20
RUNTIME_CAP = 360.0
