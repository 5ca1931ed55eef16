"""How many points each defense gives up, corrected for the players it faced.

A defense that met strong offenses allows many points without being weak. So
each line's score is split into the player's own level and the opponent's
effect, by least squares. The levels drop out of the equations, which leaves
one small linear system per season and position, with a row for each team.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.scoring import ppr_weight
from gridspark.operators.landing import WEEKLY_KEY
from gridspark.operators.ranking import is_valid_number
from gridspark.settings import DEFAULT_SETTINGS, SKILL_POSITIONS, LeagueSettings


def scored_lines(weekly: DataFrame, settings: LeagueSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(season, week, player_id, position, opponent_team, score): one regular-season line per player and week.

    The latest landed line counts; of several, the highest score, then the
    lowest position and team. Missing catches count as none.
    """
    score = F.col("fantasy_points") + F.coalesce(F.col("receptions"), F.lit(0)) * ppr_weight(F.col("position"), settings)
    lines = weekly.where(
        (F.col("season_type") == "REG") & F.col("player_id").isNotNull() & F.col("position").isin(list(SKILL_POSITIONS))
        & is_valid_number(F.col("fantasy_points")) & (F.abs("fantasy_points") < float("inf"))
    ).select(*WEEKLY_KEY, "position", "opponent_team", "ingested_at", score.alias("score"))
    earliest = F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1))
    best = F.min(F.struct(earliest.alias("age"), (-F.col("score")).alias("lost"), "position", "opponent_team"))
    return lines.groupBy(*WEEKLY_KEY).agg(best.alias("best")).select(
        *WEEKLY_KEY, "best.position", "best.opponent_team", (-F.col("best.lost")).alias("score")
    )


def _team_effects(teams: pd.DataFrame) -> pd.DataFrame:
    """Solves one season and position; `shared` holds, for each other team, the lines of players who met both."""
    place = {team: i for i, team in enumerate(teams["opponent_team"])}
    system = np.diag(teams["lines"].to_numpy(float) + 1)
    for i, met in enumerate(teams["shared"]):
        for other in met:
            system[i, place[other["team"]]] -= other["weight"]
    effects = np.linalg.solve(system, teams["surplus"].to_numpy(float))
    overall = teams["total"].sum() / teams["lines"].sum()
    return teams[["season", "position", "opponent_team", "lines"]].assign(allowed=teams["total"] / teams["lines"], adjusted=overall + effects)


def defense_matchup_ratings(weekly: DataFrame) -> DataFrame:
    """Per season, position and opponent: lines, mean score `allowed`, and `adjusted` for the players faced.

    Player levels and team effects minimise the squared errors over all lines
    plus the squared effects, so a team seen in few lines stays near the mean.
    `adjusted` is the mean score of the season and position plus the effect.

    A player has one line a week, so the pairs of teams that a player met are
    bounded by the length of a season, and partial sums reduce them to one row
    per pair of the league's teams before the shuffle.
    """
    group = ["season", "position"]
    met = scored_lines(weekly).groupBy(*group, "player_id", F.col("opponent_team").alias("team")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    players = met.groupBy(*group, "player_id").agg(
        F.sum("n").alias("games"), F.sum("total").alias("points"), F.collect_list(F.struct("team", "n", "total")).alias("met")
    )
    each = players.select(*group, "games", "points", "met", F.inline("met"))
    surplus = F.col("total") - F.col("n") * F.col("points") / F.col("games")
    weights = F.transform("met", lambda m: F.struct(m["team"].alias("other"), (F.col("n") * m["n"] / F.col("games")).alias("weight")))
    own = F.struct(F.lit(None).cast("string").alias("other"), F.lit(0.0).alias("weight"), F.lit(True).alias("own"))
    pairs = each.select(
        *group, "team", "n", "total", surplus.alias("surplus"),
        F.inline(F.concat(F.array(own), F.transform(weights, lambda w: F.struct(w["other"], w["weight"], F.lit(False).alias("own"))))),
    )
    summed = pairs.groupBy(*group, "team", "own", "other").agg(
        F.sum("weight").alias("weight"), F.sum("n").alias("lines"), F.sum("total").alias("total"), F.sum("surplus").alias("surplus")
    )
    of_team = lambda c: F.max(F.when(F.col("own"), F.col(c))).alias(c)
    teams = summed.groupBy(*group, F.col("team").alias("opponent_team")).agg(
        of_team("lines"), of_team("total"), of_team("surplus"),
        F.collect_list(F.when(~F.col("own"), F.struct(F.col("other").alias("team"), "weight"))).alias("shared"),
    )
    return teams.groupBy(*group).applyInPandas(
        _team_effects, "season int, position string, opponent_team string, lines long, allowed double, adjusted double"
    )
