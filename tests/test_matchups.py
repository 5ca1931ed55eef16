"""Defense ratings against a dense least-squares solution."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from gridspark.operators import matchups
from gridspark.sources.landed import load

COLUMNS = "player_id string, season int, week int, season_type string, position string, opponent_team string, ingested_at timestamp, fantasy_points double, receptions int"


def plain(rows):
    """Levels and effects of every season and position in one dense system with a penalty row per team."""
    best = {}
    for r in rows:
        if r.season_type == "REG" and r.player_id is not None and r.position in ("QB", "RB", "WR", "TE") and r.fantasy_points is not None \
                and np.isfinite(r.fantasy_points):
            score = r.fantasy_points + (r.receptions or 0) * {"QB": 0, "RB": 0.5, "WR": 0.5, "TE": 1}[r.position]
            rank = (-r.ingested_at.timestamp(), -score, r.position, r.opponent_team)
            key = (r.player_id, r.season, r.week)
            best[key] = min(best.get(key, rank), rank)
    groups = defaultdict(list)
    for (player, season, _), (_, lost, position, team) in best.items():
        groups[season, position].append((player, team, -lost))
    out = {}
    for group, lines in groups.items():
        players, teams = ({x: i for i, x in enumerate(sorted({line[c] for line in lines}))} for c in (0, 1))
        system = np.zeros((len(lines) + len(teams), len(players) + len(teams)))
        scores = np.array([s for *_, s in lines])
        for i, (player, team, _) in enumerate(lines):
            system[i, players[player]] = system[i, len(players) + teams[team]] = 1
        system[len(lines):, len(players):] = np.eye(len(teams))
        effects = np.linalg.lstsq(system, np.append(scores, np.zeros(len(teams))))[0][len(players):]
        for team, i in teams.items():
            own = [s for _, t, s in lines if t == team]
            out[*group, team] = (len(own), np.mean(own), scores.mean() + effects[i])
    return out


def check(weekly):
    found = {(r.season, r.position, r.opponent_team): (r.lines, r.allowed, r.adjusted) for r in matchups.defense_matchup_ratings(weekly).collect()}
    wanted = plain(weekly.collect())
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        assert found[key] == pytest.approx(row, abs=1e-6)
    return found


def test_landed_lines(spark, sf001, odd):
    for folder in (sf001, odd):
        assert check(load(spark, folder, "weekly_player_stats").where("season >= 2023"))


def test_corrected_tied_and_unusable_lines(spark):
    first, later = datetime(2024, 9, 9), datetime(2024, 9, 12)
    rows = [
        ("a", 2024, 1, "REG", "TE", "X", first, 50.0, 0), ("a", 2024, 1, "REG", "TE", "X", later, 5.0, 2),
        ("a", 2024, 1, "REG", "TE", "Y", later, 7.0, 0), ("a", 2024, 1, "REG", "TE", "W", later, 6.0, 1),
        ("a", 2024, 2, "REG", "TE", "Y", first, 9.0, None), ("b", 2024, 1, "REG", "TE", "Y", first, 1.0, 0),
        ("b", 2024, 2, "POST", "TE", "Y", first, 99.0, 0), (None, 2024, 2, "REG", "TE", "Y", first, 99.0, 0),
        ("b", 2024, 3, "REG", "te", "Y", first, 99.0, 0), ("b", 2024, 3, "REG", "TE", "Y", first, float("inf"), 0),
        ("b", 2024, 3, "REG", "TE", "Y", first, float("nan"), 0), ("b", 2024, 3, "REG", "TE", "Y", first, None, 0),
    ]
    weekly = spark.createDataFrame(rows, COLUMNS)
    found = check(weekly)
    assert {k[2]: v[0] for k, v in found.items()} == {"W": 1, "Y": 2}
    assert check(weekly.union(weekly)).keys() == found.keys()
    assert matchups.defense_matchup_ratings(weekly.limit(0)).count() == 0
