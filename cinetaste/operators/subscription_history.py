"""Every state that users' subscriptions went through, without replaying a user in one task.

A replace or reset begins an epoch of its user. Within one, a provider is switched by its changes
alone: the first switches it on, the next off, and so on. Two changes in a row therefore bound a
time in which the provider was on, and the state after an event is the set of providers whose
time covers it. All steps sort or group by more than the user, so a user with very many events is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from .ordering import global_positions, last_before
from .state import with_effect

#: Positions are listed in pieces of this many, so that a long time never becomes one array.
PIECE = 10_000


def subscription_history(eff: DataFrame) -> DataFrame:
    """``event_id, user_id, step, provider_ids, country`` after every replace, toggle and reset.

    Replace sets the providers, toggle switches each of the event's, reset empties the set. Null lists
    are empty; null and repeated ids and redelivered events are ignored. The country is that of the
    event, the default one if null or after a reset.
    """
    ids = F.coalesce(F.array_distinct(F.filter("provider_ids", lambda p: p.isNotNull())), F.array().cast("array<int>"))
    reset = F.col("effect") == "reset_settings"
    events = with_effect(eff, "replace_subscriptions", "toggle_provider", "reset_settings").dropDuplicates(["event_id"]).select(
        "event_id", "user_id", "ts", (F.col("effect") == "toggle_provider").alias("toggle"),
        F.when(reset, F.array().cast("array<int>")).otherwise(ids).alias("ids"),
        F.when(reset | F.col("country").isNull(), F.lit(K.DEFAULT_COUNTRY_CODE)).otherwise(F.col("country")).alias("country"))
    placed = global_positions(events, ["user_id", "ts", "event_id"])
    first = placed.groupBy("user_id").agg(F.min("pos").alias("first"))
    # The position of the user's latest replace or reset names the epoch; before any, that of the first event.
    placed = last_before(placed, "pos", F.when(~F.col("toggle"), F.col("pos")), "epoch").join(first, "user_id").withColumn(
        "epoch", F.greatest("epoch", "first"))

    changes = placed.select("epoch", F.explode("ids").alias("provider"), "pos")
    numbered = global_positions(changes, ["epoch", "provider", "pos"], out="n")
    group = numbered.groupBy("epoch", "provider").agg(F.min("n").alias("n0"))
    ends = placed.groupBy("epoch").agg((F.max("pos") + 1).alias("epoch_end"))
    on = (numbered.join(group, ["epoch", "provider"])
          .groupBy("epoch", "provider", F.floor((F.col("n") - F.col("n0")) / 2).alias("pair"))
          .agg(F.min("pos").alias("start"), F.max("pos").alias("end"), F.count("*").alias("size"))
          .join(ends, "epoch")
          .select("provider", "start", F.when(F.col("size") == 2, F.col("end")).otherwise(F.col("epoch_end")).alias("end")))
    pieces = on.select("provider", "end", F.explode(F.sequence("start", F.col("end") - 1, F.lit(PIECE))).alias("start"))
    covered = pieces.select("provider", F.explode(F.sequence(
        "start", F.least(F.col("end"), F.col("start") + PIECE) - 1)).alias("pos"))
    states = covered.groupBy("pos").agg(F.array_sort(F.collect_list("provider")).alias("provider_ids"))
    return placed.join(states, "pos", "left").select(
        "event_id", "user_id", (F.col("pos") - F.col("first") + 1).alias("step"),
        F.coalesce("provider_ids", F.array().cast("array<int>")).alias("provider_ids"), "country")
