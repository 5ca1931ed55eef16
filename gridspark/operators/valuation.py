"""Auction valuation: projections -> points -> age-adjusted value -> value over
replacement -> prices that sum to a fixed budget -> tiers and labels.

Plan shape. Scoring, the age curve and tiers are column expressions. The
replacement level is a per-position order statistic computed with
`row_number() <= max demand`, which plans as a window group limit that trims
each map partition before the shuffle. The overall rank is a distributed row
number (`global_row_number`) instead of an unpartitioned window. Pricing
works on the top N rows only (N is a setting), so its totals and arg-max are
bounded; the tail is priced by a column literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.names import display_name
from gridspark.functions.rounding import round_half_even, safe_ratio
from gridspark.functions.scoring import age_band, age_multiplier, fantasy_points, ppr_weight, price_tier
from gridspark.operators.landing import WEEKLY_KEY, latest_weekly_lines
from gridspark.operators.ranking import global_row_number
from gridspark.settings import DEFAULT_SETTINGS, MIN_ROUTES, LeagueSettings

PROJECTION_COLUMNS = ["sleeper_id", "gsis_id", "name", "position", "team", "age", "proj_pts"]
AUCTION_COLUMNS = [
    "player_id", "player_name", "rank", "position", "auction_value", "tier", "tier_desc",
    "ranking_note", "data_source", "created_at",
]


def _directory_entry_empty(directory: DataFrame) -> F.Column:
    """True when every directory field but sleeper_id is null."""
    others = [F.col(c).isNull() for c in directory.columns if c != "sleeper_id"]
    cond = F.lit(True)
    for c in others:
        cond = cond & c
    return cond


def projection_table(
    ingested: DataFrame, directory: DataFrame, season: int, settings: LeagueSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Season points of every skill player with a real projection and a directory entry.

    Unknown ids and empty directory entries drop; only positive points are kept.
    """
    real = ingested.where((F.col("season") == season) & F.col("is_real")).select("sleeper_id", "stats")
    entries = directory.where(~_directory_entry_empty(directory)).where(
        F.col("position").isin(list(settings.skill_positions))
    )
    joined = real.join(entries, "sleeper_id", "inner")
    scored = joined.select(
        "sleeper_id", "gsis_id",
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "position", "team", F.col("age").cast("double").alias("age"),
        fantasy_points(F.col("stats"), F.col("position"), settings).alias("proj_pts"),
    )
    return scored.where(F.col("proj_pts") > 0)


def unmatched_projections(ingested: DataFrame, directory: DataFrame, season: int) -> DataFrame:
    """Real projections of the season dropped because the directory lacks or empties the player."""
    real = ingested.where((F.col("season") == season) & F.col("is_real")).select("sleeper_id").distinct()
    entries = directory.select("sleeper_id", _directory_entry_empty(directory).alias("__empty"))
    return (
        real.join(entries, "sleeper_id", "left")
        .where(F.col("__empty").isNull() | F.col("__empty"))
        .select("sleeper_id", F.when(F.col("__empty").isNull(), F.lit("unknown")).otherwise(F.lit("empty")).alias("reason"))
    )


def with_dyn_val(resolved: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add dyn_val = proj_pts x age multiplier (unrounded)."""
    return resolved.withColumn("dyn_val", F.col("proj_pts") * age_multiplier(F.col("position"), F.col("age"), settings))


def _demand_table(spark, settings: LeagueSettings) -> DataFrame:
    rows = [(pos, int(k)) for pos, k in settings.demand.items()]
    return spark.createDataFrame(rows, "position string, demand int")


def replacement_levels(valued: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per demanded position: the k-th largest dyn_val (ties count), the smallest when fewer, 0 when none."""
    demand = _demand_table(valued.sparkSession, settings)
    max_k = max(settings.demand.values())
    by_value = Window.partitionBy("position").orderBy(F.col("dyn_val").desc())
    top = (
        valued.where(F.col("position").isin(list(settings.demand)))
        .select("position", "dyn_val", F.row_number().over(by_value).alias("__rn"))
        .where(F.col("__rn") <= max_k)
    )
    # The demand table has one row per configured position, so broadcasting it is bounded.
    levels = (
        top.join(F.broadcast(demand), "position")
        .where(F.col("__rn") <= F.col("demand"))
        .groupBy("position")
        .agg(F.min("dyn_val").alias("level"))
    )
    return demand.join(levels, "position", "left").select(
        "position", "demand", F.coalesce(F.col("level"), F.lit(0.0)).alias("level")
    )


def value_over_replacement(resolved: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """dyn_val, vor, vor_adj (quarterback premium), the overall rank 1..n and pos_rank.

    Rank order: vor_adj desc, dyn_val desc, proj_pts desc, sleeper_id asc;
    pos_rank numbers rows within position in that same order.
    """
    settings.validate()
    scored = _over_replacement(with_dyn_val(resolved, settings), settings).select(*resolved.columns, "dyn_val", "vor", "vor_adj")
    order = [("vor_adj", False), ("dyn_val", False), ("proj_pts", False), ("sleeper_id", True)]
    return global_row_number(scored, order, "rank", group_col="position", group_rank_col="pos_rank")


def _over_replacement(valued: DataFrame, settings: LeagueSettings) -> DataFrame:
    """`valued` with vor, its dyn_val over the position's replacement level, and vor_adj."""
    levels = replacement_levels(valued, settings).select("position", "level")
    vor = F.greatest(F.col("dyn_val") - F.col("level"), F.lit(0.0))
    vor_adj = F.when(F.col("position") == "QB", F.col("vor") * F.lit(float(settings.qb_premium))).otherwise(F.col("vor"))
    # levels has one row per configured position: a bounded broadcast.
    return valued.join(F.broadcast(levels), "position", "left").withColumn("vor", vor).withColumn("vor_adj", vor_adj)


def auction_pricing(ranked: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Prices: the top N by rank share the budget in proportion to vor_adj; the rest cost 1.

    p = 1 + vor_adj / S x (B - N), rounded half to even, floored at 1, with
    B - N reserved for N players even when fewer exist; when S is 0 every p is
    1. The drift B - sum(p) goes to the top row with the highest price (lowest
    rank among equal prices), so the top prices total B exactly. pos_rank comes
    from `value_over_replacement`.
    """
    settings.validate()
    n, budget = settings.top_n, settings.budget
    # At most N rows: the windows below see a bounded set.
    top = ranked.where(F.col("rank") <= n)
    whole = Window.partitionBy()
    total = F.sum("vor_adj").over(whole)
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("vor_adj") / total)
    raw = round_half_even(F.lit(1.0) + share * F.lit(float(budget - n)))
    floored = F.greatest(raw.cast("long"), F.lit(1).cast("long"))
    priced_top = top.withColumn("__p", floored)
    first = Window.partitionBy().orderBy(F.col("__p").desc(), F.col("rank").asc())
    priced_top = (
        priced_top.withColumn("__drift", F.lit(budget).cast("long") - F.sum("__p").over(whole))
        .withColumn("__first", F.row_number().over(first) == 1)
        .withColumn("auction_value", F.col("__p") + F.when(F.col("__first"), F.col("__drift")).otherwise(F.lit(0)))
        .drop("__p", "__drift", "__first")
    )
    tail = ranked.where(F.col("rank") > n).withColumn("auction_value", F.lit(1).cast("long"))
    return priced_top.unionByName(tail)


def auction_pricing_view(priced: DataFrame) -> DataFrame:
    return priced.select("sleeper_id", "gsis_id", "rank", "position", "vor_adj", "auction_value", "pos_rank")


def auction_values(
    priced: DataFrame,
    season: int,
    run_instant: datetime | None = None,
    settings: LeagueSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The published auction board: ids, rank, price, tier and labels.

    `run_instant` stamps every row; by default the query's current timestamp.
    """
    tier = price_tier(F.col("auction_value"), settings)
    note = F.concat(
        F.col("position"), F.col("pos_rank").cast("string"), F.lit(" · "),
        round_half_even(F.col("proj_pts")).cast("long").cast("string"), F.lit(" proj pts"),
    )
    created = F.current_timestamp() if run_instant is None else F.lit(run_instant).cast("timestamp")
    return priced.select(
        F.col("gsis_id").alias("player_id"),
        F.col("name").alias("player_name"),
        "rank", "position", "auction_value",
        tier["tier"].alias("tier"), tier["tier_desc"].alias("tier_desc"),
        note.alias("ranking_note"),
        F.lit(f"Sleeper {season} proj · VOR + SF premium").alias("data_source"),
        created.alias("created_at"),
    )


def auction_tier_summary(board: DataFrame) -> DataFrame:
    """Players and dollars per tier present on the board."""
    return board.groupBy("tier", "tier_desc").agg(
        F.count(F.lit(1)).alias("players"), F.sum("auction_value").cast("long").alias("dollars")
    )


def position_budget_share(priced: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How the budget splits across positions among the priced top N."""
    return (
        priced.where(F.col("rank") <= settings.top_n)
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("players"), F.sum("auction_value").cast("long").alias("dollars"))
        .withColumn("budget_share", F.col("dollars").cast("double") / F.lit(float(settings.budget)))
    )


def age_adjustment_impact(valued: DataFrame) -> DataFrame:
    """Per position: players, projected and age-adjusted totals, and the mean multiplier."""
    return valued.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("proj_pts").alias("proj_total"),
        F.sum("dyn_val").alias("dyn_total"),
        F.avg(F.col("dyn_val") / F.col("proj_pts")).alias("mean_multiplier"),
    )


def projection_accuracy(
    resolved: DataFrame, weekly: DataFrame, season: int, settings: LeagueSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Projected against actual league points for each projected player of a past season.

    Actual points come from the latest regular-season lines of that season:
    fantasy_points + receptions x the reception weight of the projected
    position. Lines are summed per player id first, so the join carries one row
    per player instead of one per week.
    """
    read = weekly.select(*WEEKLY_KEY, "ingested_at", "season_type", "fantasy_points", "receptions")
    lines = latest_weekly_lines(read.where(F.col("season") == season)).where(F.col("season_type") == "REG")
    per_player = lines.groupBy(F.col("player_id").alias("__pid")).agg(
        F.sum("fantasy_points").alias("__fp"), F.sum("receptions").alias("__rec")
    )
    joined = resolved.join(per_player, resolved["gsis_id"] == per_player["__pid"], "left")
    actual = F.col("__fp") + F.col("__rec").cast("double") * ppr_weight(F.col("position"), settings)
    return joined.select(
        "sleeper_id", "gsis_id", "position", "proj_pts",
        actual.alias("actual_pts"), (actual - F.col("proj_pts")).alias("error"),
    )


def auction_backtest(priced: DataFrame, weekly: DataFrame, season: int, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The prices of a past season's board beside those that the points then scored would have earned.

    Hindsight prices follow the same rules with actual points in place of
    age-adjusted projections; players without a line scored nothing. A positive
    profit marks players who were cheap.
    """
    scored = F.round(F.coalesce(F.nanvl("actual_pts", F.lit(0.0)), F.lit(0.0)), 2)
    actual = projection_accuracy(priced, weekly, season, settings).select("sleeper_id", "position", scored.alias("dyn_val"))
    order = [("vor_adj", False), ("dyn_val", False), ("sleeper_id", True)]
    hindsight = auction_pricing(global_row_number(_over_replacement(actual, settings), order, "rank"), settings)
    return priced.join(
        hindsight.select("sleeper_id", F.col("dyn_val").alias("actual_pts"), F.col("auction_value").alias("hindsight_value")), "sleeper_id"
    ).select(
        "sleeper_id", "gsis_id", "position", "actual_pts", "auction_value", "hindsight_value",
        (F.col("hindsight_value") - F.col("auction_value")).alias("profit"),
    )


def draft_board(board: DataFrame, opportunity: DataFrame, production: DataFrame, routes: DataFrame, min_routes: int = MIN_ROUTES) -> DataFrame:
    """The auction board with each player's figures of one season beside the price.

    `opportunity`, `production` and `routes` hold that season's expected-points
    rows, receiving production and estimated routes. Each is brought to one row
    per player before it meets the board, so a traded player's production
    counts once and no board row multiplies. Figures are null where the id has
    none; `shared_id` marks ids that stand on several board rows.
    """
    scored = opportunity.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("total_fantasy_points").alias("points"), F.sum("total_fantasy_points_exp").alias("expected")
    )
    received = production.select(F.col("gsis_id").alias("player_id"), "targets", "receiving_yards")
    run = routes.groupBy(F.col("gsis_id").alias("player_id")).agg(F.sum("routes_est").alias("routes_est"))
    shared = board.groupBy("player_id").agg((F.count(F.lit(1)) > 1).alias("shared_id"))
    joined = board.join(shared, "player_id")
    for figures in (scored, received, run):
        joined = joined.join(figures, "player_id", "left")
    enough = F.when(F.col("routes_est") >= min_routes, F.col("routes_est"))
    return joined.select(
        "player_id", "player_name", "rank", "position", "auction_value", "games", "points", "expected", "targets", "receiving_yards",
        "routes_est", safe_ratio(F.col("receiving_yards"), enough, 3).alias("yprr_est"), "shared_id",
    )


def scored_seasons(weekly: DataFrame, registry: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean league points per week and number of weeks of each skill player and regular season, with position and birth date.

    Corrected lines count in their latest version. Players whose position or
    birth date is unknown or contradictory are left out.
    """
    people = registry.where(F.col("gsis_id").isNotNull()).groupBy(F.col("gsis_id").alias("player_id")).agg(
        F.min("position").alias("position"), F.max("position").alias("__position"),
        F.min("birth_date").alias("born"), F.max("birth_date").alias("__born"),
    ).where((F.col("position") == F.col("__position")) & (F.col("born") == F.col("__born")) & F.col("position").isin(list(settings.skill_positions)))
    lines = weekly.where((F.col("season_type") == "REG") & F.col("player_id").isNotNull() & ~F.isnan("fantasy_points"))
    score = F.col("fantasy_points") + F.col("receptions") * ppr_weight(F.col("position"), settings)
    # The following steps group by player and more, so they keep the join's partitioning.
    player = ["player_id", "position", "born"]
    weeks = (
        lines.select("player_id", "season", "week", "ingested_at", "fantasy_points", "receptions").join(people, "player_id")
        .groupBy(*player, "season", "week").agg(F.max(F.struct("ingested_at", score.alias("score")))["score"].alias("score"))
    )
    return weeks.groupBy(*player, "season").agg(F.avg("score").alias("mean"), F.count(F.lit(1)).alias("games"))


def age_curve_from_history(weekly: DataFrame, registry: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How league points per game change from one season to the next, per position and age band.

    Each player with regular-season lines in two successive seasons is a pair,
    banded by completed years on 1 September of the later one. `change` is the
    pairs' summed points per game of the later season over those of the
    earlier: above 1, players of that age still improve. See `scored_seasons`
    for which lines and players count.
    """
    seasons = scored_seasons(weekly, registry, settings).withColumnRenamed("mean", "later")
    career = Window.partitionBy("player_id").orderBy("season")
    pairs = seasons.select("*", F.lag("later").over(career).alias("earlier"), F.lag("season").over(career).alias("before")).where(
        F.col("season") == F.col("before") + 1
    )
    had_birthday = F.date_format("born", "MMdd") <= "0901"
    age = F.col("season") - F.year("born") - F.when(had_birthday, 0).otherwise(1)
    return (
        pairs.withColumn("age_to", age_band(F.col("position"), age, settings)["cutoff"].cast("int")).where(F.col("age_to").isNotNull())
        .groupBy("position", "age_to")
        .agg(F.count(F.lit(1)).alias("pairs"), (F.sum("later") / F.when(F.sum("earlier") > 0, F.sum("earlier"))).alias("change"))
    )


AGE_CURVE_FROM_HISTORY_SQL = """
WITH people AS (
  SELECT gsis_id, min(position) AS position, min(birth_date) AS born FROM player_registry WHERE gsis_id IS NOT NULL
  GROUP BY gsis_id HAVING count(DISTINCT position) = 1 AND count(DISTINCT birth_date) = 1
), scored AS (
  SELECT player_id, people.position, born, season, week, ingested_at,
         fantasy_points + receptions * CASE people.position WHEN 'QB' THEN 0 WHEN 'TE' THEN 1 ELSE 0.5 END AS score
  FROM weekly_player_stats JOIN people ON player_id = gsis_id
  WHERE season_type = 'REG' AND NOT isnan(fantasy_points) AND people.position IN ('QB', 'RB', 'WR', 'TE')
), means AS (
  SELECT player_id, position, born, season, avg(score) AS mean
  FROM (SELECT DISTINCT ON (player_id, season, week) * FROM scored ORDER BY player_id, season, week, ingested_at DESC, score DESC)
  GROUP BY ALL
), pairs AS (
  SELECT b.position, date_part('year', age(make_date(b.season, 9, 1), b.born)) AS age, a.mean AS earlier, b.mean AS later
  FROM means a JOIN means b ON a.player_id = b.player_id AND b.season = a.season + 1
)
SELECT position, CAST(CASE WHEN age <= 23 THEN 23 WHEN age <= 26 THEN 26 WHEN age <= 28 THEN 28 WHEN age <= 30 THEN 30
  WHEN age <= 32 THEN 32 ELSE 99 END AS INTEGER) AS age_to, count(*) AS pairs,
  CASE WHEN sum(earlier) > 0 THEN sum(later) / sum(earlier) END AS change
FROM pairs WHERE age <= 99 GROUP BY ALL
"""


#: Weeks after which a player's own scoring tells as much as that of the position.
SETTLED_WEEKS = 8.0


def season_points_forecast(
    weekly: DataFrame, registry: DataFrame, seasons: Sequence[int], settings: LeagueSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """League points per week that each player of one season is expected to score in the next.

    A linear model for each position and forecast season weighs the last
    season, the whole career and the age; both means count the more, the more
    weeks they rest on. It learns from every pair of successive seasons before
    the forecast one. Spark adds up the normal equations; what is solved here
    is one small system for each position and season.
    """
    career = Window.partitionBy("player_id").orderBy("season")
    weeks, scored = F.sum("games").over(career), F.sum(F.col("mean") * F.col("games")).over(career)
    own = lambda mean, n: mean * n / (n + SETTLED_WEEKS)
    age = (F.col("season") - F.year("born") - 26) / 10.0
    inputs = F.array(
        F.lit(1.0), F.col("games") / (F.col("games") + SETTLED_WEEKS), own(F.col("mean"), F.col("games")), weeks / (weeks + SETTLED_WEEKS),
        own(scored / weeks, weeks), age, age * age,
    )
    known = scored_seasons(weekly, registry, settings).select(
        "*", inputs.alias("x"), F.lead("season").over(career).alias("next"), F.lead("mean").over(career).alias("y"), F.lead("games").over(career).alias("w")
    )
    forecast = F.explode(F.array(*map(F.lit, seasons))).alias("forecast_season")
    size = 7
    products = [F.sum(F.col("w") * F.col("x")[i] * F.col("x")[j]).alias(f"x{i}{j}") for i in range(size) for j in range(i, size)]
    sums = (
        known.where(F.col("next") == F.col("season") + 1).select("position", "next", "x", "y", "w", forecast)
        .where(F.col("next") < F.col("forecast_season")).groupBy("position", "forecast_season")
        .agg(*products, *[F.sum(F.col("w") * F.col("x")[i] * F.col("y")).alias(f"y{i}") for i in range(size)])
    )
    models = []
    for row in sums.collect():  # one row for each position and forecast season
        matrix = np.array([[row[f"x{min(i, j)}{max(i, j)}"] for j in range(size)] for i in range(size)])
        weights = np.linalg.solve(matrix + np.eye(size), np.array([row[f"y{i}"] for i in range(size)]))
        models.append((row["position"], row["forecast_season"], weights.tolist()))
    fitted = weekly.sparkSession.createDataFrame(models, "position string, forecast_season int, weights array<double>")
    expected = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    return (
        known.select("player_id", "position", "season", "games", "mean", "x", forecast).where(F.col("season") == F.col("forecast_season") - 1)
        .join(F.broadcast(fitted), ["position", "forecast_season"], "left")
        # Without any earlier pair of seasons, the last mean is all there is to go by.
        .select(F.col("forecast_season").alias("season"), "player_id", "position", "games", F.col("mean").alias("last_avg"),
                F.coalesce(expected, "mean").alias("forecast"))
    )


def forecast_error(forecast: DataFrame, weekly: DataFrame, registry: DataFrame, season: int) -> DataFrame:
    """One row: the mean absolute error of a season's forecast and of simply expecting the last mean again."""
    reached = scored_seasons(weekly, registry).where(F.col("season") == season).select("player_id", F.col("mean").alias("reached"))
    off = lambda name: F.avg(F.abs(F.col(name) - F.col("reached"))).alias(name)
    return forecast.where(F.col("season") == season).join(reached, "player_id").agg(off("forecast"), off("last_avg"))
