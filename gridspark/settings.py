"""League and pipeline settings.

All tunables of the curation, route-efficiency and valuation jobs live in one
frozen dataclass so a job's behaviour is fully described by its arguments.
Expressions that depend on the settings (scoring weights, age bands, tiers)
are generated from these values as Spark `when` chains, never evaluated in
Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Skill positions kept by curation and valuation (exact, case-sensitive text).
SKILL_POSITIONS = ("QB", "RB", "WR", "TE")

# Positions whose snaps feed the route estimate (quarterbacks do not run routes).
ROUTE_POSITIONS = ("WR", "TE", "RB")

# Seasons covered by the route-efficiency table (snap shares start in 2012).
ROUTE_SEASONS = tuple(range(2012, 2026))

CURRENT_SEASON = 2025
PROJECTION_SEASON = 2026
MIN_ROUTES = 50

# Projected-stat weights of league scoring, in the order they are summed.
# The reception weight is position dependent and sits between rec_2pt and fum_lost.
STAT_WEIGHTS = (
    ("pass_yd", 0.04),
    ("pass_td", 4.0),
    ("pass_int", -2.0),
    ("pass_2pt", 2.0),
    ("rush_yd", 0.1),
    ("rush_td", 6.0),
    ("rush_2pt", 2.0),
    ("rec_yd", 0.1),
    ("rec_td", 6.0),
    ("rec_2pt", 2.0),
    ("rec", None),
    ("fum_lost", -2.0),
)

# Points per reception by position; any other position gets the default.
PPR_BY_POSITION = {"QB": 0.0, "RB": 0.5, "WR": 0.5, "TE": 1.0}
PPR_DEFAULT = 0.5

# Multiplier of projected value up to and including an age, by position.
AGE_CURVE = {
    "QB": ((23, 1.04), (26, 1.03), (28, 1.00), (30, 0.96), (32, 0.90), (99, 0.82)),
    "RB": ((23, 1.12), (26, 1.05), (28, 0.96), (30, 0.86), (32, 0.74), (99, 0.62)),
    "WR": ((23, 1.12), (26, 1.07), (28, 1.00), (30, 0.92), (32, 0.84), (99, 0.74)),
    "TE": ((23, 1.10), (26, 1.06), (28, 1.00), (30, 0.95), (32, 0.90), (99, 0.84)),
}

# How many players of each position the league starts; the last of them sets the replacement level.
POSITIONAL_DEMAND = {"QB": 24, "RB": 34, "WR": 48, "TE": 14}

# Factor on what a quarterback is worth above replacement.
QB_PREMIUM = 1.5

# Number of players who share the budget, and its dollars.
AUCTION_TOP_N = 300
AUCTION_BUDGET = 3000

# Price tiers: (minimum price, tier label, description), highest first; the last is the catch-all.
TIERS = (
    (50, "TIER 1", "Elite / anchor"),
    (30, "TIER 2", "Strong starter"),
    (18, "TIER 3", "Solid starter"),
    (8, "TIER 4", "Flex / depth"),
    (2, "TIER 5", "Bench upside"),
    (None, "TIER 6", "Min-value / stash"),
)

# Ids for players whom no source lists, by their name as projected.
SYNTHETIC_ID_OVERRIDES = {"Orrin Vandermeer": "VANDERMEER_2026"}

# What readers of the route table must know; published as its comment.
ROUTE_TABLE_COMMENT = (
    "Yards per route and target rate are estimates: routes are taken as a player's share of offensive snaps times "
    "the team's dropbacks in each game. Nobody charted the routes. Tight ends and backs who stay in to block get too "
    "many. Built from free data; use it to compare players, not as absolute figures."
)


@dataclass(frozen=True)
class LeagueSettings:
    """Everything the valuation needs to know about the league."""

    skill_positions: tuple[str, ...] = SKILL_POSITIONS
    stat_weights: tuple[tuple[str, float | None], ...] = STAT_WEIGHTS
    ppr_by_position: dict[str, float] = field(default_factory=lambda: dict(PPR_BY_POSITION))
    ppr_default: float = PPR_DEFAULT
    age_curve: dict[str, tuple[tuple[int, float], ...]] = field(default_factory=lambda: dict(AGE_CURVE))
    demand: dict[str, int] = field(default_factory=lambda: dict(POSITIONAL_DEMAND))
    qb_premium: float = QB_PREMIUM
    top_n: int = AUCTION_TOP_N
    budget: int = AUCTION_BUDGET
    tiers: tuple[tuple[int | None, str, str], ...] = TIERS
    overrides: dict[str, str] = field(default_factory=lambda: dict(SYNTHETIC_ID_OVERRIDES))

    def validate(self) -> None:
        """Fail fast when a priced position lacks a demand, age curve or reception weight."""
        missing = [
            (pos, what)
            for pos in self.skill_positions
            for what, table in (("demand", self.demand), ("age_curve", self.age_curve), ("ppr", self.ppr_by_position))
            if pos not in table
        ]
        if missing:
            raise ValueError(f"league settings do not cover every position: {missing}")
        if self.top_n <= 0 or self.budget < self.top_n:
            raise ValueError("the budget must give each of the top_n players at least 1")


DEFAULT_SETTINGS = LeagueSettings()
