"""League scoring, age curve and price tiers as column expressions.

Every rule is generated from `LeagueSettings` into a `when` chain or a sum of
products, so it is evaluated by Spark's code generator rather than by Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions.rounding import round_tenth_binary
from gridspark.settings import DEFAULT_SETTINGS, LeagueSettings


def ppr_weight(position: Column, settings: LeagueSettings = DEFAULT_SETTINGS) -> Column:
    """Points per reception for the position (the default for any other position)."""
    expr = None
    for pos, weight in settings.ppr_by_position.items():
        expr = (F.when(position == pos, F.lit(float(weight))) if expr is None
                else expr.when(position == pos, F.lit(float(weight))))
    default = F.lit(float(settings.ppr_default))
    return default if expr is None else expr.otherwise(default)


def fantasy_points(stats: Column, position: Column, settings: LeagueSettings = DEFAULT_SETTINGS) -> Column:
    """Season fantasy points of a sparse stat map under league scoring.

    The weighted stats are folded left to right starting from 0.0 (double
    arithmetic, so the order is part of the result) and the total is rounded to
    a tenth of its exact binary value, ties to even. The fold runs over a
    literal array of (stat, weight) pairs, which keeps the expression small
    however many stats are scored; a null weight stands for the
    position-dependent reception weight.
    """
    terms = F.array(*[
        F.struct(F.lit(key).alias("stat"), F.lit(None if weight is None else float(weight)).cast("double").alias("weight"))
        for key, weight in settings.stat_weights
    ])
    per_reception = ppr_weight(position, settings)

    def add(total: Column, term: Column) -> Column:
        value = F.coalesce(F.nullif(F.try_element_at(stats, term["stat"]), F.lit("")).try_cast("double"), F.lit(0.0))
        return total + value * F.coalesce(term["weight"], per_reception)

    return round_tenth_binary(F.aggregate(terms, F.lit(0.0), add))


def age_band(position: Column, age: Column, settings: LeagueSettings = DEFAULT_SETTINGS) -> Column:
    """struct(cutoff, multiplier) of the first age-curve band whose cutoff the age is <=; null for a null age or past the last.

    The bands of each position are a literal array looked up by position, and
    the first fitting band is found with `filter`, so the expression stays small.
    """
    pairs = []
    for pos, bands in settings.age_curve.items():
        pairs.append(F.lit(pos))
        pairs.append(F.array(*[
            F.struct(F.lit(float(cutoff)).alias("cutoff"), F.lit(float(mult)).alias("multiplier"))
            for cutoff, mult in bands
        ]))
    curve = F.try_element_at(F.create_map(*pairs), position)
    fitting = F.filter(curve, lambda band: age <= band["cutoff"])
    return F.try_element_at(fitting, F.lit(1))


def age_multiplier(position: Column, age: Column, settings: LeagueSettings = DEFAULT_SETTINGS) -> Column:
    """Age-curve multiplier; without a band it is 1.0."""
    return F.coalesce(age_band(position, age, settings)["multiplier"], F.lit(1.0))


def price_tier(price: Column, settings: LeagueSettings = DEFAULT_SETTINGS) -> Column:
    """struct(tier, tier_desc) of a price from the ordered tier bands."""
    expr = None
    fallback = None
    for floor, label, desc in settings.tiers:
        value = F.struct(F.lit(label).alias("tier"), F.lit(desc).alias("tier_desc"))
        if floor is None:
            fallback = value
            continue
        expr = F.when(price >= floor, value) if expr is None else expr.when(price >= floor, value)
    if expr is None:
        return fallback
    return expr.otherwise(fallback) if fallback is not None else expr
