"""Fold the append-only action log into every user's current state.

Every state table is a pure function of the set of accepted events, ordered by
``(ts, event_id)`` and never by arrival, so a batch fold and any streamed fold
agree.  Each fold is an aggregate (``max_by``/``min``/``count``) keyed by user and
film or provider, which Spark pre-aggregates inside each task: the account that
holds a large share of all events is summed down before any shuffle, and no task
holds a user's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K

FILM_ACTIONS = ["rate", "mark_watched", "dismiss", "watch_add", "watch_remove"]
RATED_ACTIONS = ["rate", "mark_watched"]

#: What an accepted event of each action changes.
EFFECTS = {
    "rate": ["set_rating", "set_moods"],
    "mark_watched": ["set_rating", "set_moods", "watch_remove"],
    "watch_add": ["watch_add"],
    "watch_remove": ["watch_remove", "dismiss"],
    "dismiss": ["dismiss"],
    "set_subscriptions": ["replace_subscriptions"],
    "toggle_provider": ["toggle_provider"],
    "set_preference": ["set_preference"],
    "delete_preference": ["delete_preference"],
    "reset_settings": ["reset_settings"],
}


def _order_key() -> Column:
    return F.struct(F.col("ts"), F.col("event_id"))


def reject_reason() -> Column:
    """Why an event must be rejected, or null when it is accepted."""
    action = F.col("action")
    rating = F.col("rating")
    return (
        F.when(~action.isin(list(EFFECTS)) | action.isNull(), F.lit("unknown action"))
        .when(action.isin(RATED_ACTIONS) & rating.isNull(), F.lit("missing rating"))
        .when(action.isin(RATED_ACTIONS) & ((rating < 0) | (rating > 100)), F.lit("rating out of range"))
        .when(action.isin(FILM_ACTIONS) & F.col("film_id").isNull(), F.lit("missing film"))
    )


def _effect_list() -> Column:
    action = F.col("action")

    def arr(*names):
        return F.array(*[F.lit(n) for n in names])

    any_language = (action == "set_preference") & (F.col("pref_key") == "language") & (F.col("pref_value") == "Any")
    found = F.when(reject_reason().isNotNull(), arr("reject")).when(any_language, arr("delete_preference"))
    for name, changes in EFFECTS.items():
        found = found.when(action == name, arr(*changes))
    return found


def deduplicate_events(actions: DataFrame) -> DataFrame:
    """One row per ``event_id``: redelivered copies carry identical values."""
    return actions.dropDuplicates(["event_id"])


def effects(actions: DataFrame) -> DataFrame:
    """Every (event, effect) pair with the event's payload; rejected events give ``reject``.

    Redelivered events stay: the folds below give the same state with and without them, so
    the log needs no shuffle by event first.
    """
    return actions.withColumn("effect", F.explode(_effect_list()))


def action_effects(actions: DataFrame) -> DataFrame:
    """The effects of every event, once however often it was delivered."""
    return effects(deduplicate_events(actions)).select("event_id", "user_id", "ts", "effect")


def with_effect(eff: DataFrame, *names: str) -> DataFrame:
    """Rows with one of the effects; the actions behind them are a filter that reaches the scan."""
    causes = [action for action, changes in EFFECTS.items() if set(changes) & set(names)]
    if "delete_preference" in names and "set_preference" not in causes:
        causes.append("set_preference")
    return eff.where(F.col("action").isin(causes) & F.col("effect").isin(*names))


def accepted(eff: DataFrame) -> DataFrame:
    return eff.where(F.col("effect") != "reject")


def active_users(eff: DataFrame) -> DataFrame:
    """Users with at least one accepted event."""
    return accepted(eff).select("user_id").distinct()


def current_ratings(eff: DataFrame) -> DataFrame:
    """Latest accepted rating per (user, film) by ``(ts, event_id)``."""
    last = (
        with_effect(eff, "set_rating")
        .groupBy("user_id", "film_id")
        .agg(F.max_by(F.struct("rating", "ts"), _order_key()).alias("_last"))
    )
    return last.select(
        "user_id", "film_id",
        F.col("_last.rating").cast("int").alias("rating"),
        F.col("_last.ts").alias("rated_at"),
    )


def current_mood_reactions(eff: DataFrame) -> DataFrame:
    """The latest mood set per (user, film), one row per distinct mood string."""
    last = (
        with_effect(eff, "set_moods")
        .groupBy("user_id", "film_id")
        .agg(F.max_by(F.coalesce(F.col("moods"), F.array().cast("array<string>")),
                      _order_key()).alias("_moods"))
    )
    return (
        last.select("user_id", "film_id", F.explode(F.array_distinct("_moods")).alias("mood"))
        .where(F.col("mood").isNotNull())
    )


def current_dismissed(eff: DataFrame) -> DataFrame:
    """Grow-only dismissal set with the first dismissal time."""
    return (
        with_effect(eff, "dismiss")
        .groupBy("user_id", "film_id")
        .agg(F.min("ts").alias("dismissed_at"))
    )


def watchlist_state(eff: DataFrame) -> DataFrame:
    """Films whose latest list effect is an add, with that add's time (no catalog filter)."""
    last = (
        with_effect(eff, "watch_add", "watch_remove")
        .groupBy("user_id", "film_id")
        .agg(F.max_by(F.struct("effect", "ts"), _order_key()).alias("_last"))
    )
    return last.where(F.col("_last.effect") == "watch_add").select(
        "user_id", "film_id", F.col("_last.ts").alias("added_at"))


def current_watchlist(eff: DataFrame, films: DataFrame) -> DataFrame:
    """Listing: present films in the catalog with a poster, newest first per user."""
    from .ordering import positions_within

    postered = films.where(F.col("poster_path").isNotNull() & (F.col("poster_path") != "")).select("film_id")
    present = watchlist_state(eff).join(postered, "film_id", "left_semi")
    return positions_within(
        present, ["user_id"], [F.col("added_at").desc(), F.col("film_id").asc()], out="position",
    ).select("user_id", "film_id", "added_at", "position")


def current_subscriptions(eff: DataFrame) -> DataFrame:
    """Final (provider, country) set per user after replaces, toggles and resets.

    Membership of one provider depends only on the last whole-set event (replace
    or reset) and on the parity of that provider's later toggles, so the fold is
    two aggregates and a join instead of a per-user sequential replay. Toggles are the one
    effect that a redelivered event would change, so they alone are deduplicated, and they are
    spread by provider after the join, which lets Spark split a user with very many of them.
    """
    key = _order_key()
    snaps = (
        with_effect(eff, "replace_subscriptions", "reset_settings")
        .groupBy("user_id")
        .agg(
            F.max_by(F.struct("effect", "provider_ids", "country"), key).alias("_s"),
            F.max(key).alias("_skey"),
        )
    )
    members = snaps.where(F.col("_s.effect") == "replace_subscriptions").select(
        "user_id",
        F.explode(F.array_distinct(F.col("_s.provider_ids"))).alias("provider_id"),
        F.coalesce(F.col("_s.country"), F.lit(K.DEFAULT_COUNTRY_CODE)).alias("snap_country"),
    ).where(F.col("provider_id").isNotNull())
    toggles = (
        with_effect(eff, "toggle_provider")
        .dropDuplicates(["event_id"])
        .select("user_id", "ts", "event_id", "country",
                F.explode(F.array_distinct("provider_ids")).alias("provider_id"))
        .where(F.col("provider_id").isNotNull())
        .join(snaps.select("user_id", "_skey"), "user_id", "left")
        .where(F.col("_skey").isNull() | (key > F.col("_skey")))
        .repartition("user_id", "provider_id")
        .groupBy("user_id", "provider_id")
        .agg(F.count(F.lit(1)).alias("_flips"), F.max_by("country", key).alias("toggle_country"))
    )
    joined = members.join(toggles, ["user_id", "provider_id"], "full")
    present0 = F.col("snap_country").isNotNull()
    odd = F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 1
    final = (present0 & ~odd) | (~present0 & odd)
    return joined.where(final).select(
        "user_id",
        F.col("provider_id").cast("int").alias("provider_id"),
        F.when(F.coalesce(F.col("_flips"), F.lit(0)) > 0, F.col("toggle_country"))
        .otherwise(F.col("snap_country")).alias("country"),
    )


def preference_state(eff: DataFrame) -> DataFrame:
    """Latest write per (user, key); a reset writes both keys."""
    key = _order_key()
    writes = (
        with_effect(eff, "set_preference", "delete_preference", "reset_settings")
        .select(
            "user_id", "ts", "event_id",
            F.explode(
                F.when(F.col("effect") == "reset_settings", F.array(
                    F.struct(F.lit("country").alias("k"), F.lit(K.DEFAULT_COUNTRY_NAME).alias("val"),
                             F.lit(False).alias("del")),
                    F.struct(F.lit("language").alias("k"), F.lit(None).cast("string").alias("val"),
                             F.lit(True).alias("del")),
                )).otherwise(F.array(
                    F.struct(F.col("pref_key").alias("k"), F.col("pref_value").alias("val"),
                             (F.col("effect") == "delete_preference").alias("del")),
                ))
            ).alias("w"),
        )
    )
    return (
        writes.groupBy("user_id", F.col("w.k").alias("k"))
        .agg(F.max_by(F.col("w"), key).alias("_last"))
    )


def current_preferences(eff: DataFrame) -> DataFrame:
    """Country (default Switzerland) and language (default null) per user with any setting event."""
    st = preference_state(eff)
    live = ~F.col("_last.del")
    return st.groupBy("user_id").agg(
        F.max(F.when((F.col("k") == "country") & live, F.col("_last.val"))).alias("_country"),
        F.max(F.when((F.col("k") == "language") & live, F.col("_last.val"))).alias("language"),
    ).select(
        "user_id",
        F.coalesce(F.col("_country"), F.lit(K.DEFAULT_COUNTRY_NAME)).alias("country"),
        "language",
    )


STATE_TABLES = ["ratings", "moods", "dismissed", "watch_state", "subscriptions", "preferences"]


def fold_state(eff: DataFrame) -> dict[str, DataFrame]:
    """The six state tables from effects; catalog filters (poster, known film) apply on use."""
    return {
        "ratings": current_ratings(eff),
        "moods": current_mood_reactions(eff),
        "dismissed": current_dismissed(eff),
        "watch_state": watchlist_state(eff),
        "subscriptions": current_subscriptions(eff),
        "preferences": current_preferences(eff),
    }


def resolve_locales(users: DataFrame, prefs: DataFrame, locales: DataFrame) -> DataFrame:
    """Country name (default Switzerland) and its code (default CH) per user."""
    countries = locales.where(F.col("kind") == "country").select(
        F.col("english_name").alias("country_name"), F.col("code").alias("_code"))
    return (
        users.join(prefs.select("user_id", F.col("country").alias("_pref")), "user_id", "left")
        .select("user_id", F.coalesce("_pref", F.lit(K.DEFAULT_COUNTRY_NAME)).alias("country_name"))
        .join(F.broadcast(countries.dropDuplicates(["country_name"])), "country_name", "left")
        .select("user_id", "country_name",
                F.coalesce("_code", F.lit(K.DEFAULT_COUNTRY_CODE)).alias("country"))
    )


def locale_names(locales: DataFrame) -> DataFrame:
    """Sorted distinct country and language names for the settings lists."""
    return (
        locales.select("kind", F.col("english_name").alias("name")).distinct()
        .orderBy("kind", "name")
    )


def settings_choices(locales: DataFrame) -> DataFrame:
    """``kind, position, name``: countries and languages by name, with Any before all languages.

    Names stay as written, in code point order; empty ones are left out. The lists are as short as
    the fixed table of locales.
    """
    names = locales.where(F.col("kind").isin("country", "language") & (F.col("english_name") != "")).select(
        "kind", F.col("english_name").alias("name"))
    none = locales.sparkSession.range(1).select(F.lit("language").alias("kind"), F.lit("Any").alias("name"))
    order = Window.partitionBy("kind").orderBy((F.col("kind") == "language") & (F.col("name") != "Any"), "name")
    return names.unionByName(none).distinct().select(
        "kind", F.row_number().over(order).alias("position"), "name")
